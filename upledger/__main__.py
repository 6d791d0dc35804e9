from upledger.cli import main

main()
