"""Reference phrases and templates for licence detection."""

# Licence names, matched as consecutive words, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Excerpts from public licence texts and their standard notices, keyed by label.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License"],
    "all-rights-reserved": ["All rights reserved."],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "cc-by": ["Licensed under CC BY", "Creative Commons Attribution License"],
    "cc-by-nc": [
        "Licensed under CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-sa": ["Licensed under CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 Public Domain Dedication"],
    "gpl": [
        "licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}
