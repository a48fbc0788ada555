"""License notice templates used by the license scanner."""

from __future__ import annotations

import re
from dataclasses import dataclass

from creditloom.llm.words import ALPHANUMERIC


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice and its label. Square brackets mark the mandatory key phrases.

    For ``is_base`` templates, the scan also reports match counts and positions.
    """

    label: str
    notice: str
    is_base: bool = False

    def __post_init__(self) -> None:
        if not any(is_mandatory for _, is_mandatory in self.words()):
            raise ValueError(
                f"the template for {self.label} has no key phrase in brackets"
            )

    def words(self) -> list[tuple[str, bool]]:
        """Tokenize the notice into ordered ``(word, is_mandatory)`` pairs."""
        parts = re.split(r"[\[\]]", self.notice.encode().lower().decode())
        return [
            (word, part_idx % 2 == 1)
            for part_idx, part in enumerate(parts)
            for word in re.findall(f"{ALPHANUMERIC}+", part)
        ]


# Three base indicator phrases, followed by the standard notices of common public licenses.
TEMPLATES = (
    LicenseTemplate("cc-by", "[CC BY]", is_base=True),
    LicenseTemplate("gpl", "[General Public License]", is_base=True),
    LicenseTemplate("reserved", "[All rights reserved]", is_base=True),
    LicenseTemplate(
        "agpl", "under the terms of the GNU [Affero General Public License]"
    ),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    LicenseTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    LicenseTemplate("cc-by-nc", "[CC BY-NC] 4.0"),
    LicenseTemplate("cc-by-nc", "a [Creative Commons Attribution-NonCommercial] 4.0"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND] 4.0"),
    LicenseTemplate("cc-by-nd", "a [Creative Commons Attribution-NoDerivatives] 4.0"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA] 4.0"),
    LicenseTemplate("cc-by-sa", "a [Creative Commons Attribution-ShareAlike] 4.0"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate(
        "gpl-2.0", "licensed under the [GNU General Public License, version 2]"
    ),
    LicenseTemplate(
        "gpl-2.0",
        "the [GNU General Public License] as published by the Free Software Foundation; "
        "either [version 2] of the License",
    ),
    LicenseTemplate(
        "gpl-3.0", "licensed under the [GNU General Public License, version 3]"
    ),
    LicenseTemplate(
        "gpl-3.0",
        "the [GNU General Public License] as published by the Free Software Foundation, "
        "either [version 3] of the License",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the GNU [Lesser General Public License]"
    ),
    LicenseTemplate("mit", "Released under the [MIT License]"),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge, to any person obtaining] a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate("mpl-2.0", "the terms of the [Mozilla Public License], v. [2.0]"),
    LicenseTemplate(
        "unlicense", "[free and unencumbered] software released into the public domain"
    ),
)
