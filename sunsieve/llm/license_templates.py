"""Templates for the names and notices of well-known licences."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a licence.

    Templates with ``key_phrases`` allow fuzzy matching, provided every key phrase appears verbatim.
    All other templates must match word for word.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Names of the four most common licence families.
COMMON_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Other licence names, variants and SPDX tags.
OTHER_NAMES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("boost", "Boost Software License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl", "SPDX-License-Identifier: MPL"),
)

# The opening sentences of the standard notices.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer.",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial"
        " applications, and to alter it and redistribute it freely, subject to the following"
        " restrictions",
        ("is granted to anyone", "redistribute it freely"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one",
        ("Mozilla Public License", "2.0"),
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}.0-or-later",
            "This program is free software: you can redistribute it and/or modify it under the"
            " terms of the GNU General Public License as published by the Free Software Foundation,"
            f" either version {version} of the License, or (at your option) any later version.",
            ("GNU General Public License", f"version {version}", "any later version"),
        )
        for version in (2, 3)
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
