"""Phrases and templates used for license detection."""

# License names mapped to labels. A name matches wherever its words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Standard notices and opening sentences of public licenses, mapped to labels. Matching ignores word order.
TEMPLATES = {
    "All rights reserved.": "all-rights-reserved",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "www.apache.org/licenses/LICENSE-2.0": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met": "bsd",
    "Licensed under a Creative Commons Attribution License.": "cc-by",
    "Licensed under CC BY-NC.": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-SA.": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "Licensed under the GNU General Public License.": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "GNU Affero General Public License": "agpl",
    "GNU Lesser General Public License": "lgpl",
    "Released under the MIT License.": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "This is free and unencumbered software released into the public domain.": "unlicense",
}
