"""Text templates used to train the licence classifier and confirm its predictions."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence family's common `names` and sentences from its standard `notices`.

    `terms` are the lowercase unigrams and bigrams that distinguish it from all other families.
    """

    terms: tuple[str, ...]
    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _creative_commons_names(*variants: tuple[str, str]) -> tuple[str, ...]:
    """Build short and full licence names for every version from (short, full) suffix pairs."""
    versions = ("", "2.0 Generic", "3.0 Unported", "4.0 International")
    return tuple(
        name
        for short_suffix, full_suffix in variants
        for version in versions
        for name in (
            f"CC BY{short_suffix} {version[:3] or 'license'}",
            f"Creative Commons Attribution{full_suffix} {version} License",
        )
    )


FAMILIES = {
    "agpl": LicenseFamily(
        ("affero", "agpl", "agplv3"),
        ("GNU Affero General Public License", "AGPL-3.0", "AGPLv3"),
    ),
    "apache": LicenseFamily(
        ("apache", "in compliance"),
        (
            "Apache License, Version 2.0",
            "Apache License",
            "Apache Software License",
            "Apache-2.0",
        ),
        ("You may not use this file except in compliance with the License.",),
    ),
    "bsd": LicenseFamily(
        ("bsd", "binary forms"),
        ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
        ),
    ),
    "cc-by": LicenseFamily(
        tuple(
            f"{word} {suffix}"
            for word in ("by", "attribution")
            for suffix in (2, 3, 4, "license")
        ),
        _creative_commons_names(("", "")),
    ),
    "cc-by-nc": LicenseFamily(
        ("by nc", "attribution noncommercial", "attribution non"),
        (
            "CC BY-NC",
            "Creative Commons Attribution Non-Commercial",
            *_creative_commons_names(
                ("-NC", "-NonCommercial"),
                ("-NC-ND", "-NonCommercial-NoDerivatives"),
                ("-NC-SA", "-NonCommercial-ShareAlike"),
            ),
        ),
    ),
    "cc-by-nd": LicenseFamily(
        ("by nd", "attribution noderivatives", "attribution noderivs"),
        (
            "CC BY-ND",
            "Creative Commons Attribution-NoDerivs",
            *_creative_commons_names(("-ND", "-NoDerivatives")),
        ),
    ),
    "cc-by-sa": LicenseFamily(
        ("by sa", "attribution sharealike"),
        ("CC BY-SA", *_creative_commons_names(("-SA", "-ShareAlike"))),
    ),
    "gpl": LicenseFamily(
        ("gnu general", "gpl", "gplv2", "gplv3"),
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the"
            " terms of the GNU General Public License",
        ),
    ),
    "lgpl": LicenseFamily(
        ("gnu lesser", "lgpl"),
        ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
        (
            "This library is free software; you can redistribute it and/or modify it under the"
            " terms of the GNU Lesser General Public License",
        ),
    ),
    "mit": LicenseFamily(
        ("mit", "expat", "hereby granted"),
        ("MIT License", "MIT licence", "Expat License"),
        (
            "License: MIT",
            "Licensed under MIT.",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files",
        ),
    ),
    "mpl": LicenseFamily(
        ("mozilla public", "mpl"),
        ("Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "proprietary": LicenseFamily(
        ("rights reserved", "proprietary", "unauthorized copying", "be reproduced"),
        (),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("cc0", "unlicense", "public domain"),
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        (
            "This work is dedicated to the public domain.",
            "This is free and unencumbered software released into the public domain.",
        ),
    ),
}

# Sentence templates that grant a licence, formatted with one of its names.
PHRASINGS = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "The text is available under a {}.",
    "Distributed under the terms of the {}, version 2 or later.",
)

# Synthetic sentences that share vocabulary with notices but do not grant a licence.
HARD_NEGATIVES = (
    "The pilot's license was suspended under the terms of the ruling.",
    "They studied at MIT before the software was released.",
    "The Apache helicopter is available to the general public as a model.",
    "All seats are reserved, and human rights are the subject of this work.",
    "A gnu is a lesser known antelope.",
    "Version 2.0 of the program is 4.0 times faster than version 3.0.",
    "The creative use of the commons needs no attribution.",
    "Send it by mail and cc the library.",
    "Permission to copy the file was not granted.",
    "The domain is public, but its source code is confidential.",
    "A licensed dealer may not charge for the documentation.",
    "Mozilla and BSD are names of software.",
)

# Matches a negated licence clause, up to the end of the sentence or a transition such as "but".
NEGATION_PATTERN = (
    r"(?i)(?:\bnot|\bnever|\bno\s+longer|n\Wt)\s+(?:be\s+|been\s+)?"
    r"(?:(?:licen[sc]ed|released|distributed|published|available|offered)\s+)?"
    r"(?:under|covered\s+by|subject\s+to|in\s+the\s+public)\b"
    r"(?s:.*?)(?=[.;!?](?:\s|$)|\b(?:but|instead|it\s+is)\b|$)"
)

# Uninformative as unigrams, so these count only in a bigram with a non-stop word.
STOP_WORDS = frozenset(
    "a an and any are as at be but by can for in into is it its may no not of or than that the"
    " they this to under was with you".split()
)
