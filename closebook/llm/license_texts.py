"""Reference data for the license scanner: license names, standard clauses and negative examples."""

from __future__ import annotations

UNKNOWN, NONE = "unknown", "none"

# License names used in notices, by family. The part before "|" is sufficient to confirm a match.
LICENSE_NAMES = {
    "MIT": ("MIT License", "MIT Licence", "Expat License"),
    "Apache": (
        "Apache License|, Version 2.0",
        "Apache Software License| 1.1",
        "Apache 2.0| license",
    ),
    "BSD": (
        "BSD 3-Clause| License",
        "BSD 2-Clause| License",
        "BSD License",
        "BSD-style license",
    ),
    "GPL": (
        "GNU General Public License|, version 3",
        "GNU General Public License| v2.0 or later",
        "GNU GPL| version 2",
        "GPLv3",
        "GPLv2",
    ),
    "LGPL": (
        "GNU Lesser General Public License|, version 2.1",
        "GNU Library General Public License",
        "GNU LGPL| v3",
    ),
    "AGPL": ("GNU Affero General Public License|, version 3", "GNU AGPL| v3", "AGPLv3"),
    "MPL": ("Mozilla Public License|, v. 2.0", "MPL 2.0"),
    "CC-BY": (
        "CC BY| 4.0",
        "CC BY| 3.0 license",
        "Creative Commons Attribution| 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA| 4.0",
        "CC BY-SA| 3.0",
        "Creative Commons Attribution-ShareAlike| 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND| 4.0",
        "Creative Commons Attribution-NoDerivatives| 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC| 4.0",
        "CC BY-NC-SA| 3.0",
        "CC BY-NC-ND| 4.0",
        "Creative Commons Attribution-NonCommercial| 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike| License",
    ),
    "public-domain": (
        "CC0| 1.0 Universal",
        "Creative Commons Zero| license",
        "Unlicense",
    ),
}

# SPDX identifiers by license family.
SPDX_IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "GPL": ("GPL-2.0|-only", "GPL-3.0|-or-later"),
    "LGPL": ("LGPL-2.1|-or-later", "LGPL-3.0|-only"),
    "AGPL": ("AGPL-3.0|-only",),
    "MPL": ("MPL-2.0",),
}

# Clauses from the license texts and their standard headers.
LICENSE_CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software.",
    ),
    "Apache": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ),
}

# License notice templates, with a placeholder for the license name.
NOTICE_FORMATS = (
    "{}",
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is distributed under the terms of the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Copyright (c) 2020 the authors. All rights reserved. Use of this source code is governed by the {}.",
    "License: {}",
)
SPDX_FORMAT = "SPDX-License-Identifier: {}"

# Licenses outside the supported families, used as training examples for the unknown class.
OTHER_LICENSE_NAMES = (
    "Academic Free License 3.0",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Common Development and Distribution License",
    "Eclipse Public License v2.0",
    "Educational Community License, Version 2.0",
    "European Union Public Licence",
    "GNU Free Documentation License, version 1.3",
    "ISC License",
    "LaTeX Project Public License",
    "Microsoft Public License",
    "Open Database License",
    "Open Government Licence v3.0",
    "Open Software License 3.0",
    "PostgreSQL License",
    "Python Software Foundation License",
    "SIL Open Font License 1.1",
    "zlib License",
)

# Synthetic negative examples that use license vocabulary but do not grant a license.
NON_LICENSE_SENTENCES = (
    "She renewed her driver's license last week.",
    "He studied physics at MIT and later taught there.",
    "The Apache web server was updated to version 2.4.",
    "The museum is open to the general public on Sundays.",
    "All seats are reserved for members, who have the same voting rights.",
    "The bar lost its license to sell alcohol.",
    "Only a licensed electrician may do this work.",
    "The prisoner was released under a general amnesty.",
    "Version 3.0 of the software was released in May.",
    "The gnu is a large antelope.",
    "The House of Commons debated the creative industries.",
    "Please cc me by Friday.",
    "BSD and Linux share many tools.",
    "Permission to land was granted by the tower.",
    "The domain name of the public library has changed.",
    "The project is free of charge, but terms and conditions apply.",
    "Mozilla published a new version of its browser.",
    "Copyright law protects the authors of original work.",
)

# Words that carry no signal on their own. N-grams containing only stop words are excluded from the features.
STOP_WORDS = frozenset("""
    a all an and any are as at be by can for he her in is it its may no not of on or she that the this to was with you
    """.split())
