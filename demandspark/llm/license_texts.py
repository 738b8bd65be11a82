"""Wordings of common license notices, by SPDX identifier (LicenseRef-* where SPDX has none)."""

from itertools import product

TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ],
    "BSD-2-Clause": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ],
    "LicenseRef-BSD": ["Licensed under the BSD License.", "Released under the BSD License."],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
        this work.""",
    ],
}

TEMPLATES["BSD-3-Clause"] = [
    "Licensed under the BSD 3-Clause License.",
    "Licensed under the 3-Clause BSD License.",
    "Licensed under the New BSD License.",
    TEMPLATES["BSD-2-Clause"][0] + """ 3. Neither the name of the copyright holder nor the names of its contributors may be
    used to endorse or promote products derived from this software without specific prior written permission.""",
]


def _gnu(short: str, name: str, version: str, work: str = "program") -> list[str]:
    return [
        f"This work is licensed under the GNU {name}, version {version}.",
        f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
        published by the Free Software Foundation, either version {version} of the License, or (at your option) any
        later version.""",
        f"Licensed under the GNU {name}, version {version}.",
        *(f"{verb} under the {short}{v}." for verb in ("Licensed", "Released") for v in (f"v{version}", f" v{version}", f"-{float(version)}")),
    ]


TEMPLATES |= {
    "GPL-3.0": _gnu("GPL", "General Public License", "3"),
    "GPL-2.0": _gnu("GPL", "General Public License", "2"),
    "LGPL-3.0": _gnu("LGPL", "Lesser General Public License", "3", "library"),
    "LGPL-2.1": _gnu("LGPL", "Lesser General Public License", "2.1", "library"),
    "LGPL-2.0": _gnu("LGPL", "Library General Public License", "2", "library"),
    "AGPL-3.0": _gnu("AGPL", "Affero General Public License", "3"),
}

# Notices that name no version are reported without one.
for _short, _long in (("GPL", "General"), ("LGPL", "Lesser General"), ("AGPL", "Affero General")):
    TEMPLATES[f"LicenseRef-{_short}"] = [
        f"{verb} under the {name}." for verb in ("Licensed", "Released")
        for name in (_short, f"{_short} License", f"GNU {_short}", f"GNU {_long} Public License")]

for _license, _name in (("MPL-2.0", "Mozilla Public License 2.0"), ("MPL-2.0", "Mozilla Public License, version 2.0"),
                        ("EPL-2.0", "Eclipse Public License 2.0"), ("EPL-1.0", "Eclipse Public License 1.0"),
                        ("BSL-1.0", "Boost Software License 1.0"), ("BSL-1.0", "Boost Software License, version 1.0"),
                        ("ISC", "ISC License")):
    TEMPLATES.setdefault(_license, []).extend(f"{verb} under the {_name}." for verb in ("Licensed", "Released"))

#: Conditions of the Creative Commons licenses, with the ways they are spelt.
_CONDITIONS = {"NC": ("NonCommercial", "Non-Commercial"), "SA": ("ShareAlike", "Share Alike"),
               "ND": ("NoDerivatives", "NoDerivs", "No Derivative Works")}
#: Versions with what follows them in the name; notices often leave out both.
_VERSIONS = {"": "", "1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

# Every variant has its own wordings: a notice also holds all the words of a variant with fewer conditions.
for _own in ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND")):
    for _version, _scope in _VERSIONS.items():
        _names = [" ".join(f"Creative Commons {'-'.join(('Attribution', *spelt))} {_version} {_scope} License".split())
                  for spelt in product(*(_CONDITIONS[c] for c in _own))]
        TEMPLATES["-".join(filter(None, ("CC-BY", *_own, _version)))] = [
            *(f"This work is licensed under a {name}." for name in _names),
            *(f"Licensed under a {name}." for name in _names),
            f"Licensed under CC {'-'.join(('BY', *_own))} {_version}".rstrip() + ".",
        ]
