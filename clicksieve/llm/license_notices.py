"""Licence names and notice phrases used to train the licence classifier."""

# Common names and SPDX identifiers for each licence family.
NAMES = {
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "Apache": ("Apache License", "Apache Software License", "Apache-2.0"),
    "BSD": ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("Creative Commons Attribution", "CC BY"),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "CC BY-NC",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
    ),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", "CC BY-ND"),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", "CC BY-SA"),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
        "LGPLv3",
    ),
    "MIT": ("MIT License", "MIT-style license", "Expat License"),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
}

# Boilerplate sentences from the licence texts and their recommended headers.
NOTICES = {
    "Apache": (
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        "The above copyright notice and this permission notice shall be included in all copies "
        "or substantial portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
}

# Grant sentence templates for any licence name, and version suffixes that may follow the name.
GRANTS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "This Source Code Form is subject to the terms of {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "{} as published by the Free Software Foundation.",
    'Licensed under {} (the "License"); you may not use this file except in compliance with the '
    "License.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)
VERSIONS = (
    "",
    "",
    ", Version 2.0",
    ", version 3",
    " v2",
    " 3.0",
    " 4.0",
    " 4.0 International",
)

# Licences outside the known families, and text that only resembles a notice: both labelled unknown.
OTHER_NAMES = (
    "Artistic License",
    "Boost Software License",
    "Eclipse Public License",
    "GNU Free Documentation License",
    "Open Database License",
    "Open Font License",
    "Open Government Licence",
    "same terms as the original",
)
HARD_NEGATIVES = (
    "A driving license is required, and all seats must be reserved.",
    "All people have the same rights.",
    "Apache helicopters flew over the base.",
    "GNU tools and the Apache web server run on BSD as well.",
    "Permission is granted by the town council, free of charge.",
    "She studied at MIT and now works for Mozilla.",
    "The commons are open to the general public.",
    "The practice is licensed under state law.",
    "The prisoner was released under the terms of an amnesty.",
    "The public can register a domain.",
)
