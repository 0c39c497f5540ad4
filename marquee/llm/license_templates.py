"""Notice templates for public licenses, labeled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A `wording` that declares a `license`.

    A match must contain every word of `name` that appears in `wording`.
    """

    license: str
    wording: str
    name: str = ""


# License names as they appear in a sentence such as "Released under ...".
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": [
        "the GNU Lesser General Public License, version 2.1",
        "the GNU LGPL v2.1",
    ],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU LGPL v3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
    "Unlicense": ["the Unlicense"],
}
# Creative Commons abbreviations mapped to their license elements.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_LICENSE_NAMES |= {
    f"CC-{abbrev}-{version}": [
        f"CC {abbrev} {version}",
        f"Creative Commons {elements} {version}",
    ]
    for abbrev, elements in _CREATIVE_COMMONS.items()
    for version in ("3.0", "4.0")
}

# Grant clauses from the license texts and their standard headers.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_GRANTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of {} as
published by the Free Software Foundation, either {} of the License, or (at your option) any later
version."""
_GRANTS |= {
    spdx_id: _GNU_HEADER.format(*names[0].split(", "))
    for spdx_id, names in _LICENSE_NAMES.items()
    if "GPL" in spdx_id
}
_ALL_RIGHTS_RESERVED = "All rights reserved"

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, f"{prefix} {name}", name)
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in ("under", "under the terms of")
    ),
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
        for spdx_id in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(spdx_id, grant, _LICENSE_NAMES[spdx_id][0])
        for spdx_id, grant in _GRANTS.items()
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", _ALL_RIGHTS_RESERVED, _ALL_RIGHTS_RESERVED
    ),
)
