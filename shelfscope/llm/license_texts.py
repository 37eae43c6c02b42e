"""Reference texts and notice templates for public licenses, grouped by family."""

# Notices that apply a license to a work. The placeholder takes a license name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Published under {}.",
    "This work is licensed under {}.",
    "This project is licensed under the terms of {}.",
    "This software is made available under {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
)

# File-level license tags. The placeholder takes an SPDX identifier.
TAG_TEMPLATES = ("SPDX-License-Identifier: {}", "License: {}")

# Commonly cited license names, by family.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "an MIT-style license", "the Expat License"),
    "BSD": ("the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"),
    "ISC": ("the ISC License",),
    "Apache": ("the Apache License", "the Apache License, Version 2.0", "Apache 2.0"),
    "MPL": (
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "the MPL 2.0",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "the GPL",
        "the GPLv2",
        "the GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "the LGPL, version 2.1",
    ),
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "the AGPL, version 3",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "the Unlicense",
        "the CC0 Public Domain Dedication",
    ),
    "proprietary": ("a proprietary license",),
}

# SPDX license identifiers, by family.
SPDX_IDENTIFIERS = {
    "MIT": ("MIT",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "Apache": ("Apache-2.0",),
    "MPL": ("MPL-2.0",),
    "GPL": ("GPL-2.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

_GNU_NOTICES = (
    """This program is free software: you can redistribute it and/or modify it under the terms of
    the GNU {} Public License as published by the Free Software Foundation, either version 3 of the
    License, or (at your option) any later version.""",
    "You should have received a copy of the GNU {} Public License along with this program.",
)

# Distinctive paragraphs from license texts and their standard headers, by family.
LICENSE_PARAGRAPHS = {
    "MIT": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
        """The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    ),
    "BSD": (
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:""",
        """Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer.""",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    "Apache": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License.""",
        """Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied.""",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL": tuple(notice.format("General") for notice in _GNU_NOTICES),
    "LGPL": tuple(notice.format("Lesser General") for notice in _GNU_NOTICES),
    "AGPL": tuple(notice.format("Affero General") for notice in _GNU_NOTICES),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        """To the extent possible under law, the author has waived all copyright and related or
        neighboring rights to this work.""",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the owner. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        """No part of this publication may be reproduced or transmitted in any form or by any means
        without the prior written permission of the publisher.""",
    ),
}

# Template values for negative examples: licenses outside the known families, and non-licenses.
OTHER_LICENSE_NAMES = (
    "the Eclipse Public License, version 2.0",
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the GNU Free Documentation License, version 1.3",
    "the Open Database License",
    "a custom license",
    "the license",
    "the laws of the state",
    "the name of the author",
)

# Sentences that mention a license without applying it.
MENTION_TEMPLATES = (
    "What does {} allow?",
    "The article compares {} with its alternatives.",
    "Lawyers still disagree about {}.",
    "A short history of {}.",
)

# Ordinary sentences that share vocabulary with notices.
HARD_NEGATIVE_TEXTS = (
    "They studied at MIT and then worked for the general public.",
    "The Apache web server, version 2.0, was released in April.",
    "You need a license to drive in public.",
    "All seats are reserved, and all rights of way must be respected.",
    "The creative team met on the commons.",
    "This software runs on GNU systems, BSD and the Mozilla browser.",
    "This work is distributed over many machines.",
    "Any person may copy the file free of charge.",
    "The domain is open to the public.",
    "Send it by 4.0 pm and CC the owner.",
)


def templates() -> dict[str, list[str]]:
    """Return all reference texts for each license family."""
    return {
        family: [
            *(template.format(name) for name in names for template in NOTICE_TEMPLATES),
            *(
                template.format(spdx_id)
                for spdx_id in SPDX_IDENTIFIERS.get(family, ())
                for template in TAG_TEMPLATES
            ),
            *LICENSE_PARAGRAPHS.get(family, ()),
        ]
        for family, names in LICENSE_NAMES.items()
    }


def build_hard_negatives() -> list[str]:
    """Build negative examples that resemble notices from the known license families."""
    names = [name for family_names in LICENSE_NAMES.values() for name in family_names]
    return [
        *(
            template.format(name)
            for name in OTHER_LICENSE_NAMES
            for template in (*NOTICE_TEMPLATES, *TAG_TEMPLATES)
        ),
        *(template.format(name) for name in names for template in MENTION_TEMPLATES),
        *HARD_NEGATIVE_TEXTS,
    ]
