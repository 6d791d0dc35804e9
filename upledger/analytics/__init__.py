"""Fleet reports implemented as DataFrame transformations."""
