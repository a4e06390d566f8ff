"""What the licence classifier learns from: notices, names and ways to state a licence.

Versions are left out where they don't matter, as the classifier ignores them.
"""

#: Paragraphs of licence texts and of the headers that files carry, by family.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "Apache": (
        "you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    ),
    "GPL": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "LGPL": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "AGPL": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License",),
    "EPL": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary",
    ),
    "CC0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work is dedicated to the public domain under the CC0 1.0 Universal license.",
    ),
    "Proprietary": (
        "All rights reserved.",
        "No part of this work may be copied without permission.",
        "Unauthorized copying is prohibited, no license is granted.",
        "No part of this publication may be reproduced or transmitted in any form without the prior written permission of the publisher.",
    ),
}
#: What people call the licences of each family.
NAMES = {
    "MIT": ("MIT", "Expat"),
    "Apache": ("Apache", "Apache Software License"),
    "GPL": ("GPL", "GNU GPL", "GNU General Public License"),
    "LGPL": ("LGPL", "GNU LGPL", "GNU Lesser General Public License", "GNU Library General Public License"),
    "AGPL": ("AGPL", "GNU AGPL", "GNU Affero General Public License"),
    "BSD": ("BSD", "BSD 3-Clause", "3-Clause BSD", "New BSD", "Simplified BSD"),
    "MPL": ("MPL", "Mozilla Public License"),
    "EPL": ("EPL", "Eclipse Public License"),
    "ISC": ("ISC",),
    "Unlicense": ("Unlicense",),
    "CC0": ("CC0", "Creative Commons Zero"),
    "CC-BY": ("CC BY", "Creative Commons Attribution", "Creative Commons Attribution International"),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike", "Creative Commons Attribution-ShareAlike International"),
    "CC-BY-NC": ("CC BY-NC", "Creative Commons Attribution-NonCommercial", "Creative Commons Attribution-NonCommercial International"),
    "CC-BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives", "Creative Commons Attribution-NoDerivatives International"),
    "CC-BY-NC-SA": ("CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND": ("CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
}
#: Sentences that put something under the licence named.
STATEMENTS = (
    "Released under the {} license", "Released under {}", "Licensed under the {} license", "Licensed under {}",
    "This work is licensed under a {} license", "Available under the {} license", "Available under the {}",
    "Distributed under the terms of the {}", "The code is {} licensed", "This project uses the {} license",
    "Published under the {} license",
)
#: Whole lines that name a licence: titles and tags.
LABELS = (
    "{} license", "The {} license", "License: {}", "License: {} license",
    "SPDX-License-Identifier: {}", "SPDX-License-Identifier: {}-only", "SPDX-License-Identifier: {}-or-later",
)
#: Names that belong to no family, for what is stated under some other licence.
OTHER_NAMES = (
    "Zlib", "Artistic", "same", "new", "Boost Software", "site", "Microsoft Public License", "city", "Open Font", "commercial", "old", "WTFPL",
)
#: Sentences that speak of licences, permission or copies without naming a family or granting anything,
#: and those that licences of several families share.
ORDINARY = (
    "He lost his driving license last year and has to take the test again.",
    "The city council granted permission to build a new bridge over the river.",
    "She asked for permission to leave the room early.",
    "The restaurant applied for a liquor license in the spring.",
    "The general public was invited to the opening of the library.",
    "Copyright law is taught in the second year of the course.",
    "They debated whether copyright should last so long.",
    "The warranty covers parts and labour for two years.",
    "A software license can be expensive for a small company.",
    "The fishing licence is valid for the whole season.",
    "The Apache helicopter was on display at the air show.",
    "MIT is a university in Massachusetts.",
    "The work was done under the terms of the contract, version two of which followed.",
    "Read the license before you use any software.",
    "They read the MIT License in class and had no questions.",
    "The lecture compared the GPL with the BSD license.",
    "The first GNU General Public License was written in 1989.",
    "Lawyers disagree about what the Apache License says on patents.",
    "Creative Commons is an organization that writes licenses.",
    "The painting has been in the public domain since the painter's heirs lost the case.",
    "Copyright 2020 by the authors.",
    "See the LICENSE file for details.",
    "The software is provided as is, without warranty of any kind, express or implied.",
    "In no event shall the authors or copyright holders be liable for any claim, damages or other liability.",
    "This program is distributed in the hope that it will be useful, but without any warranty.",
)
