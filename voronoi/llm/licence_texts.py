"""Licence notices and licence texts, by SPDX identifier. Several may share an identifier.

Close relatives stand side by side, so that a text gets the name of its own version.
"""

from voronoi.llm import long_licences as full

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""

_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""

_BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed
by the organization."""

_BSD_NAMES = """
Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without
specific prior written permission."""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS
OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN
IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""

_MPL_1_1_NOTICE = """The contents of this file are subject to the Mozilla Public License
Version 1.1 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"""

_MPL_2_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can
obtain one at https://mozilla.org/MPL/2.0/."""

_GNU = (
    ("GPL-1.0", "program", "General", "1"), ("GPL-2.0", "program", "General", "2"),
    ("GPL-3.0", "program", "General", "3"), ("LGPL-2.0", "library", "Library General", "2"),
    ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"),
    ("AGPL-3.0", "program", "Affero General", "3"),
)
_GNU_NOTICES = (
    """This {work} is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation,
either version {version} of the License, or (at your option) any later version.""",
    """This {work} is free software; you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License version {version} as published by the Free
Software Foundation.""",
    "This work is licensed under the GNU {kind} Public License, version {version}.",
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))

TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_DISCLAIMER),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC_GRANT),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + "\n3." + _BSD_NAMES),
    ("BSD-3-Clause", _BSD_CONDITIONS + "\n3." + _BSD_NAMES + _BSD_DISCLAIMER),
    ("BSD-4-Clause", _BSD_CONDITIONS + _BSD_ADVERTISING + "\n4." + _BSD_NAMES),
    ("BSD-4-Clause", _BSD_CONDITIONS + _BSD_ADVERTISING + "\n4." + _BSD_NAMES + _BSD_DISCLAIMER),
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", full.APACHE_2),
    ("MPL-1.1", _MPL_1_1_NOTICE),
    ("MPL-1.1", full.MPL_1_1),
    ("MPL-2.0", _MPL_2_NOTICE),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", full.MPL_2),
    *((name, notice.format(work=work, kind=kind, version=version))
      for name, work, kind, version in _GNU for notice in _GNU_NOTICES),
    ("GPL-1.0", full.GPL_1),
    ("GPL-2.0", full.GPL_2),
    ("GPL-3.0", full.GPL_3),
    ("LGPL-2.0", full.LGPL_2),
    ("LGPL-2.1", full.LGPL_2_1),
    ("LGPL-3.0", full.LGPL_3),
    ("AGPL-3.0", full.AGPL_3),
    *((f"CC-{code}-{version}", f"Licensed under CC {code} {version}.")
      for code, _ in _CREATIVE_COMMONS for version, _ in _CC_VERSIONS),
    *((f"CC-{code}-{version}", "This work is licensed under a Creative Commons "
       f"{name} {version} {scope} License.")
      for code, name in _CREATIVE_COMMONS for version, scope in _CC_VERSIONS),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", full.CC0),
    ("BSL-1.0", full.BOOST_1),
    ("Unlicense", full.UNLICENSE),
)
