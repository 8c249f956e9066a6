"""Templates for common licenses, keyed by SPDX identifier: short notices and license excerpts.

To match complete license files for the longer licenses, pass their full texts as extra templates.
"""

# An "all rights reserved" notice applies only when no license is granted.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_TEMPLATE = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_GNU_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version."
)
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS_LICENSES = {
    "CC-BY-4.0": "Attribution",
    "CC-BY-SA-4.0": "Attribution-ShareAlike",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives",
    "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
}
_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("ISC", "the ISC License"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Unlicense", "the Unlicense"),
    *(
        (key, f"the {name}, version {version}")
        for key, (name, version) in _GNU_LICENSES.items()
    ),
    *((key, key) for key in _CREATIVE_COMMONS_LICENSES),
    *(
        (key, f"a Creative Commons {name} 4.0 International License")
        for key, name in _CREATIVE_COMMONS_LICENSES.items()
    ),
]
_LICENSE_TEXTS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    ("BSD-2-Clause", _BSD_TEMPLATE),
    (
        "BSD-3-Clause",
        f"{_BSD_TEMPLATE} Neither the name of the copyright holder nor the names of its contributors may be "
        "used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    *(
        (key, _GNU_TEMPLATE.format(name=name, version=version))
        for key, (name, version) in _GNU_LICENSES.items()
    ),
]

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (key, f"{verb} under {name}.")
        for key, name in _LICENSE_NAMES
        for verb in ("Licensed", "Released")
    ),
    *((key, f"SPDX-License-Identifier: {key}") for key in dict(_LICENSE_NAMES)),
    *_LICENSE_TEXTS,
    (RIGHTS_RESERVED, "All rights reserved."),
)
