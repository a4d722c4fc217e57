"""Reference texts used to train the licence classifier and confirm its predictions."""

# Standard notices and characteristic sentences of widely used public licences, by family.
TEMPLATES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "CC-BY-ND": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
        "to this work.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Names used for each licence family in one-line notices.
LICENCE_NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the AGPLv3"),
    "Apache": ("the Apache License, Version 2.0", "the Apache License"),
    "BSD": ("the BSD 3-Clause License", "the BSD 2-Clause License", "the BSD License"),
    "CC-BY": ("CC BY 4.0", "CC BY 3.0"),
    "CC-BY-NC": ("CC BY-NC 4.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 3.0"),
    "CC-BY-ND": ("CC BY-ND 4.0", "CC BY-ND 3.0"),
    "CC-BY-SA": ("CC BY-SA 4.0", "CC BY-SA 3.0"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GPLv3",
    ),
    "LGPL": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL": ("the Mozilla Public License 2.0",),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}

# Common phrasings of a licence grant, with a placeholder for the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "The content is made available under {}.",
)

# Synthetic hard negatives: sentences with similar vocabulary that grant none of the licences above.
UNKNOWN_EXAMPLES = (
    "She renewed her driving license last week and received a copy by mail.",
    "The general public is not permitted in this part of the library.",
    "Version 2.0 of the software was released on Monday.",
    "He studied at MIT before he went to work for a publisher.",
    "The Apache web server reads this file when the program starts.",
    "All seats are reserved, and the conditions of the project were met.",
    "Human rights are subject to international law.",
    "The foundation published a free report on creative work in the commons.",
    "You can find the source code and the documentation in the following files.",
    "The restaurant is licensed to sell wine under the terms of its lease.",
    "The prisoner was released under strict conditions.",
    "The content of the talk is made available to any person, free of charge.",
    "Which license should the author choose for this work?",
    "Licensed under the Example Corporation Community License, Version 1.0.",
    "This work is licensed under a separate agreement with the customer.",
    "Released under the Sample Research License.",
    "Distributed under the terms of the end user agreement.",
    "SPDX-License-Identifier: LicenseRef-Custom",
)


def build_notices() -> list[dict]:
    """Return the ``family`` and ``text`` of every template and every combination of grant and licence name."""
    grants_by_family = {
        family: [grant.format(name) for name in names for grant in GRANT_TEMPLATES]
        for family, names in LICENCE_NAMES.items()
    }
    return [
        {"family": family, "text": text}
        for family, templates in TEMPLATES.items()
        for text in (*templates, *grants_by_family.get(family, ()))
    ]
