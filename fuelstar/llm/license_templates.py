"""Licence wording as templates.

``[...]`` is optional, ``{a|b}`` one of several wordings, and ``{0-30}`` any
words, here up to 30.  All other words are mandatory.  Case and punctuation
don't count.
"""

# Names of licences that count wherever they stand.
NAMES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

_GRANT = "[{this|the} {work|file|program|project|library|document|text|code|software|source code}] [is|are] {licensed|released|distributed|published|available|made available} under [the] [terms of] [the]"
_VERSION = "[version|v] {%s} [only|or later|or any later version]"

_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY {0-12} AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES INCLUDING BUT NOT LIMITED TO THE "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED"
)
_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
    "[1] Redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
    "[2] Redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
    "in the documentation and or other materials provided with the distribution "
)

# Notices and licence texts; a licence's label may have several.
NOTICES = (
    ("mit", f"{_GRANT} MIT {{license|licence}}"),
    ("mit", "SPDX License Identifier MIT"),
    (
        "mit",
        "Permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "[the Software] to deal in the Software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the Software and to permit persons to whom the Software is furnished to do so subject to "
        "the following conditions The above copyright notice and this permission notice [including the next paragraph] shall be included in all "
        "copies or substantial portions of the Software [THE SOFTWARE IS PROVIDED AS IS WITHOUT WARRANTY OF ANY KIND]",
    ),
    ("apache", f"{_GRANT} Apache {{license|licence}} {_VERSION % '2 0|2'}"),
    ("apache", "SPDX License Identifier Apache 2 0"),
    ("gpl", f"{_GRANT} GNU General Public {{license|licence}} {_VERSION % '1|2|3|2 0|3 0'}"),
    ("gpl", "SPDX License Identifier GPL {1|2|3} 0 {only|or later}"),
    (
        "gpl",
        "{0-8} is free software you can redistribute it and or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation either version {1|2|3} of the License or [at your option] any later version",
    ),
    ("lgpl", f"{_GRANT} GNU {{Lesser|Library}} General Public {{license|licence}} {_VERSION % '2|2 1|3|3 0'}"),
    ("agpl", f"{_GRANT} GNU Affero General Public {{license|licence}} {_VERSION % '3|3 0'}"),
    ("mpl", f"{_GRANT} Mozilla Public {{license|licence}} {_VERSION % '1 1|2 0'}"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License v 2 0 "
        "If a copy of the MPL was not distributed with this file You can obtain one at {1-8}",
    ),
    ("bsd-2-clause", f"{_REDISTRIBUTION} {_DISCLAIMER}"),
    (
        "bsd-3-clause",
        f"{_REDISTRIBUTION} [3] Neither the name of {{1-12}} nor the names of its contributors may be used to endorse or promote products "
        f"derived from this software without specific prior written permission {_DISCLAIMER}",
    ),
    (
        "isc",
        "Permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("cc-by", f"{_GRANT} {{CC|Creative Commons}} {{BY|Attribution}} {{3 0|4 0}}"),
    ("cc-by-sa", f"{_GRANT} {{CC|Creative Commons}} {{BY SA|Attribution ShareAlike}} {{3 0|4 0}}"),
    ("cc-by-nc", f"{_GRANT} {{CC|Creative Commons}} {{BY NC|Attribution NonCommercial}} {{3 0|4 0}}"),
    ("cc-by-nd", f"{_GRANT} {{CC|Creative Commons}} {{BY ND|Attribution NoDerivatives}} {{3 0|4 0}}"),
    ("cc0", f"{_GRANT} {{CC0|Creative Commons Zero}} [1 0]"),
)
