"""Licence texts and notices by SPDX identifier, as their publishers word them."""

_WARRANTY = """the software is provided "as is", without warranty of any kind, express or implied, including
but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.
in no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether
in an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use
or other dealings in the software."""
_BSD_START = """redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
_BSD_END = """this software is provided by the copyright holders and contributors "as is" and any express or implied
warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular
purpose are disclaimed."""

LICENCE_TEXTS: dict[str, list[str]] = {
    "MIT": [
        "released under the MIT License",
        "licensed under the MIT License",
        """permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "software"), to deal in the software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software, and
        to permit persons to whom the software is furnished to do so, subject to the following conditions: the above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        software. """
        + _WARRANTY,
    ],
    "Apache-2.0": [
        "licensed under the Apache License, Version 2.0",
        """licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. you may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. see the License for the
        specific language governing permissions and limitations under the License.""",
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "this work is licensed under the GNU General Public License, version 3",
        """this program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version.""",
    ],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2",
        "this work is licensed under the GNU General Public License, version 2",
        """this program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)
        any later version.""",
    ],
    "LGPL-3.0": [
        "licensed under the GNU Lesser General Public License, version 3",
        """this program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    ],
    "LGPL-2.1": [
        "licensed under the GNU Lesser General Public License, version 2.1",
        """this library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
        your option) any later version.""",
    ],
    "AGPL-3.0": [
        "licensed under the GNU Affero General Public License, version 3",
        """this program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    ],
    "MPL-2.0": [
        """this source code form is subject to the terms of the Mozilla Public License, v. 2.0. if a copy of the MPL was
        not distributed with this file, you can obtain one at http://mozilla.org/MPL/2.0/.""",
    ],
    "BSD-2-Clause": ["licensed under the 2-clause BSD license", f"{_BSD_START} {_BSD_END}"],
    "BSD-3-Clause": [
        "licensed under the 3-clause BSD license",
        f"""{_BSD_START} 3. neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission. {_BSD_END}""",
    ],
    "ISC": [
        """permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "Unlicense": ["this is free and unencumbered software released into the public domain"],
    "CC-BY-4.0": ["licensed under CC BY 4.0", "this work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["licensed under CC BY-SA 4.0", "this work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["licensed under CC BY-NC 4.0", "this work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
