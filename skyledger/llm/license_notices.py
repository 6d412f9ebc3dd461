"""Default phrases and templates for the license scan."""

# Phrases that must match as consecutive words, mapped to their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Sentences from the standard notices of common licenses, mapped to their labels.
TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "All rights reserved": "all-rights-reserved",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ): "bsd",
    "Creative Commons Attribution 4.0 International": "cc-by",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Licensed under CC BY-SA": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "GNU General Public License, version 2": "gpl-2",
    "SPDX-License-Identifier: GPL-2.0": "gpl-2",
    "GNU General Public License, version 3": "gpl-3",
    "SPDX-License-Identifier: GPL-3.0": "gpl-3",
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted"
    ): "isc",
    "GNU Lesser General Public License": "lgpl",
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files"
    ): "mit",
    "Released under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
