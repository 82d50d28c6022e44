"""Notices by which texts state their licence, per family, as templates of the classifier."""

#: The wording that each licence's own notice or common usage gives.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GPL license",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND": ["Licensed under CC BY-ND 4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA": [
        "Licensed under CC BY-NC-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-ND": [
        "Licensed under CC BY-NC-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "ISC": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "EPL": ["Licensed under the Eclipse Public License 2.0", "made available under the terms of the Eclipse Public License"],
    "Zlib": ["Released under the zlib License", "This software is provided 'as-is', without any express or implied warranty"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "Unlicense": ["Released under the Unlicense", "This is free and unencumbered software released into the public domain"],
    "CC0": ["Released under CC0 1.0", "Dedicated to the public domain under the Creative Commons CC0 1.0 Universal dedication"],
    "Proprietary": ["All rights reserved", "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential"],
}

#: Identifiers that follow "SPDX-License-Identifier:", per family; longer ones such as GPL-2.0-only begin with them.
IDENTIFIERS = {
    "MIT": "MIT",
    "Apache-2.0": "Apache-2.0",
    "BSD": "BSD-2-Clause BSD-3-Clause BSD-4-Clause",
    "GPL": "GPL-1.0 GPL-2.0 GPL-3.0",
    "LGPL": "LGPL-2.0 LGPL-2.1 LGPL-3.0",
    "AGPL": "AGPL-1.0 AGPL-3.0",
    "MPL-2.0": "MPL-2.0",
    "CC-BY": "CC-BY-3.0 CC-BY-4.0",
    "CC-BY-SA": "CC-BY-SA-3.0 CC-BY-SA-4.0",
    "CC-BY-NC": "CC-BY-NC-3.0 CC-BY-NC-4.0",
    "CC-BY-ND": "CC-BY-ND-3.0 CC-BY-ND-4.0",
    "CC-BY-NC-SA": "CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0",
    "CC-BY-NC-ND": "CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0",
    "ISC": "ISC",
    "EPL": "EPL-1.0 EPL-2.0",
    "Zlib": "Zlib",
    "BSL-1.0": "BSL-1.0",
    "Unlicense": "Unlicense",
    "CC0": "CC0-1.0",
}

#: Words right before a notice that turn it into its opposite.
DENIALS = {"not", "never", "isn", "aren", "wasn", "longer"}

#: Sentences that speak of licences without granting one.
OTHER = [
    "The driver lost his license after the accident",
    "You need a license to fish in this lake",
    "Students at MIT released the results of the study",
    "The committee will review the terms and conditions of the general public meeting",
    "The new version of the software is free for students",
    "All seats are reserved and all rights of way remain open",
    "The Apache helicopter made its first flight in version A",
    "Permission to copy the keys was granted by the owner",
    "Creative writing is common among the attribution committee",
    "The source of the river is subject to dispute",
]

#: Words too common to hint at a licence by themselves.
COMMON = set("a all and any are as at by except following for free in is it may modify not of on or person public program source subject terms that the this to under use via via with without work you".split())
