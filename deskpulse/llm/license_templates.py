"""Default notice templates for license scanning."""

import re
import string
from dataclasses import dataclass

# Matches a run of digits, letters and non-ASCII characters. A-Z must be lowercased first.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Template:
    """A license notice template. Key phrases, in square brackets, are required; other words may differ."""

    label: str
    wording: str

    def __post_init__(self):
        if not self.key_offsets:
            raise ValueError(
                f"The template for {self.label} has no key phrase in square brackets"
            )

    @property
    def words(self) -> list[str]:
        return [word for word, _ in self._parsed()]

    @property
    def key_offsets(self) -> list[int]:
        """The indices in ``words`` that belong to key phrases."""
        return [offset for offset, (_, is_key) in enumerate(self._parsed()) if is_key]

    def _parsed(self) -> list[tuple[str, bool]]:
        parts = re.split(r"[\[\]]", self.wording.translate(_LOWER_ASCII))
        return [
            (word, index % 2 == 1)
            for index, part in enumerate(parts)
            for word in re.findall(WORD_PATTERN, part)
        ]


# Phrases that identify a license family regardless of context.
BASE_PHRASES = (
    Template("cc-by", "[CC BY]"),
    Template("gpl", "[General Public License]"),
    Template("reserved", "[All rights reserved]"),
)

# Standard notices and opening sentences of public licenses, labeled with their SPDX names.
NOTICES = (
    Template("agpl", "[GNU Affero General Public License]"),
    Template("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    Template("apache-2.0", "SPDX-License-[Identifier: Apache-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification",
    ),
    Template("cc-by-4.0", "Licensed under [CC BY 4.0]"),
    Template("cc-by-4.0", "[Creative Commons Attribution 4.0] International License"),
    Template("cc-by-nc", "[CC BY-NC] 4.0"),
    Template("cc-by-nd", "[CC BY-ND] 4.0"),
    Template("cc-by-sa", "[CC BY-SA] 4.0"),
    Template("cc0-1.0", "[CC0 1.0] Universal"),
    Template("gpl-2.0", "under the GNU [General Public License, version 2]"),
    Template(
        "gpl-2.0",
        "[General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    Template("gpl-3.0", "under the GNU [General Public License, version 3]"),
    Template(
        "gpl-3.0",
        "[General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for [any purpose]",
    ),
    Template("lgpl", "GNU [Lesser General Public License]"),
    Template("mit", "Released under the [MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy",
    ),
    Template("mit", "SPDX-License-[Identifier: MIT]"),
    Template(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
