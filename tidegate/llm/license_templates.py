"""Templates for common license texts, their standard headers and one-line notices.

`[[...]]` is short for `<<beginOptional>>...<<endOptional>>`. See `license_scan` for the syntax.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license label and its markup. A base template is a phrase that only suggests a license."""

    label: str
    markup: str
    is_base: bool = False


BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY", is_base=True),
    LicenseTemplate("gpl", "General Public License", is_base=True),
    LicenseTemplate("reserved", "All rights reserved", is_base=True),
)

_LICENSED_UNDER = '<<var;match="licensed|released|distributed|available">> under [[the terms of]] [[the]]'
_LICENSE = '<<var;match="license|licence">>'
_HOLDER = '<<var;name="holder";words="1-12">>'

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    [[1.]] Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    [[2.]] Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_NO_ENDORSEMENT = f"""
    [[3.]] Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
    BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED.
"""
_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice [[(including the next paragraph)]] shall
    be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
    LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
    CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
    Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.
"""


def _gnu_templates(
    label: str, name: str, version: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    header = f"""
        under the terms of the GNU {name} Public {_LICENSE} as published by the Free Software
        Foundation, [[either]] version {version}
        [[of the License [[, or (at your option) any later version]] ]]
    """
    notice = f"{_LICENSED_UNDER} GNU {name} Public {_LICENSE}, [[version]] {version}"
    return LicenseTemplate(label, header), LicenseTemplate(label, notice)


def _creative_commons_templates(
    terms: str, name: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    label = f"cc-{terms}-4.0"
    return LicenseTemplate(label, f"CC {terms} 4.0"), LicenseTemplate(
        label, f"Creative Commons {name} 4.0"
    )


TEMPLATES = (
    *BASE_PHRASES,
    LicenseTemplate("mit", _MIT),
    LicenseTemplate("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    LicenseTemplate("isc", _ISC),
    LicenseTemplate("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    LicenseTemplate(
        "bsd-3-clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER
    ),
    LicenseTemplate(
        "apache-2.0",
        f"""{_LICENSED_UNDER} Apache {_LICENSE}, [[Version]] 2.0
        [[(the "License"); you may not use this file except in compliance with the License.]]""",
    ),
    LicenseTemplate(
        "mpl-2.0",
        'subject to the terms of the Mozilla Public License, <<var;match="v|version">> 2.0',
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0 [[Universal]]"),
    *_gnu_templates("gpl-2.0", "General", "2"),
    *_gnu_templates("gpl-3.0", "General", "3"),
    *_gnu_templates("lgpl-2.1", "Lesser General", "2.1"),
    *_gnu_templates("lgpl-3.0", "Lesser General", "3"),
    *_gnu_templates("agpl-3.0", "Affero General", "3"),
    *_creative_commons_templates("by", "Attribution"),
    *_creative_commons_templates("by-sa", "Attribution-ShareAlike"),
    *_creative_commons_templates("by-nd", "Attribution-NoDerivatives"),
    *_creative_commons_templates("by-nc", "Attribution-NonCommercial"),
    *_creative_commons_templates("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)
