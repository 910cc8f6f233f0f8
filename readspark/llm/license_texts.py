"""Built-in license texts and standard notices, keyed by SPDX identifier."""

from __future__ import annotations

from itertools import product

# Published texts of short licenses and standard file headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GPL_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_ALL_RIGHTS_RESERVED = "All rights reserved."

FULL_TEXTS = {
    "0BSD": _ISC.format(""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "GPL-2.0-or-later": _GPL_GRANT.format(2),
    "GPL-3.0-or-later": _GPL_GRANT.format(3),
    "ISC": _ISC.format(_ISC_CONDITION),
    "LicenseRef-All-Rights-Reserved": _ALL_RIGHTS_RESERVED,
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
}

# License aliases used in titles and notices, in addition to the SPDX identifier.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_GNU_VARIANTS = (
    ("GPL", "", "2"),
    ("GPL", "", "3"),
    ("LGPL", "Lesser", "3"),
    ("AGPL", "Affero", "3"),
)
_LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
    "BSD-2-Clause": ["Simplified BSD"],
    "BSD-3-Clause": ["New BSD"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": [],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    **{
        f"{acronym}-{version}.0-only": [
            f"{acronym}v{version}",
            f"GNU {variant} General Public License, version {version}",
        ]
        for acronym, variant, version in _GNU_VARIANTS
    },
    **{
        f"CC-{variant}-{version}": [
            f"Creative Commons {'-'.join(map(_CC_TERMS.get, variant.split('-')))} {version} {scope}"
        ]
        for variant, (version, scope) in product(
            _CC_VARIANTS, (("3.0", "Unported"), ("4.0", "International"))
        )
    },
}

# Fragments used to generate one-sentence license notices.
_NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
_NOTICE_VERBS = ("licensed", "released", "distributed")
_NOTICE_ARTICLES = ("", "a", "the", "the terms of the")

# Precomputed `licenses.compute_license_digests` output for the published texts of long licenses. A second entry
# covers the text up to "END OF TERMS AND CONDITIONS", since the "how to apply" appendix is often omitted.
LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8"),
    ("Apache-2.0", "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a"),
    ("CC0-1.0", "c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-1.0", "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8"),
    ("GPL-1.0", "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b"),
    ("GPL-2.0", "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae"),
    ("GPL-2.0", "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017"),
    ("GPL-3.0", "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e"),
    ("GPL-3.0", "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "4f5b1f698b043ceeef2571345293dbfb84bd53d5d3ce0401781310653bc7d08c"),
    ("MPL-2.0", "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723"),
)


def get_known_license_texts() -> list[tuple[str, str]]:
    """Return (SPDX identifier, text) pairs for full texts, with and without a title, and for short notices."""
    license_texts = list(FULL_TEXTS.items())
    for spdx_id, aliases in _LICENSE_NAMES.items():
        names = [
            f"{name} {suffix}"
            for name, suffix in product([spdx_id, *aliases], ("", "License"))
        ]
        texts = [f"SPDX-License-Identifier: {spdx_id}"]
        texts += [
            " ".join(parts)
            for parts in product(
                _NOTICE_SUBJECTS, _NOTICE_VERBS, ["under"], _NOTICE_ARTICLES, names
            )
        ]
        if spdx_id in FULL_TEXTS:
            titles = ["", *map("".join, product(("", "The "), names))]
            texts += map(
                "\n\n".join,
                product(titles, ("", _ALL_RIGHTS_RESERVED), [FULL_TEXTS[spdx_id]]),
            )
        license_texts += [(spdx_id, text) for text in texts]
    return license_texts
