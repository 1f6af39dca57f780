"""Names and standard notices of common public licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license, with the minimum fraction of its words that a document must match."""

    label: str
    text: str
    min_coverage: float = 1.0


# License names and aliases. These must match in full, since versions can differ by a single word.
_LICENSE_NAMES = {
    "agpl-3": ["GNU Affero General Public License", "AGPL-3.0"],
    "all-rights-reserved": ["All rights reserved"],
    "apache-2": [
        "Apache License, Version 2",
        "Apache License 2.0",
        "Apache 2.0 License",
        "Identifier: Apache-2.0",
    ],
    "bsd": ["BSD 2-Clause", "BSD 3-Clause", "under the BSD License"],
    "cc-by": [
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 3.0",
        "Creative Commons Attribution 4.0",
    ],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0", "Creative Commons Zero"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl-2": [
        "GNU General Public License, version 2",
        "GNU General Public License as published by the Free Software Foundation, either version 2",
        "GPL-2.0",
    ],
    "gpl-3": [
        "GNU General Public License, version 3",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
        "GPL-3.0",
    ],
    "isc": ["under the ISC License"],
    "lgpl": ["GNU Lesser General Public License", "LGPL-2.1", "LGPL-3.0"],
    "mit": ["under the MIT License", "SPDX-License-Identifier: MIT"],
    "mpl-2": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "MPL-2.0",
    ],
}

# Opening passages of the license texts. These allow partial matches, since they are often copied with small edits.
_LICENSE_NOTICES = {
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at. Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as
        a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
}

TEMPLATES = (
    *(
        Template(label, name)
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        Template(label, notice, min_coverage=0.7)
        for label, notice in _LICENSE_NOTICES.items()
    ),
)
