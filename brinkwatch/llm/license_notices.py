"""Training data for licence detection: common notices, full licence texts and hard negatives."""

import re
from importlib import resources

UNKNOWN = "unknown"

# The names and abbreviations of each licence family.
LICENSE_NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPL"),
    "apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache-2.0",
        "Apache Software License",
    ),
    "artistic": ("Artistic License", "Artistic-2.0"),
    "bsd": ("BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"),
    "cc-by": (
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivatives",
        "CC BY-ND",
        "CC BY-ND 4.0",
    ),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike",
        "CC BY-SA",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "epl": ("Eclipse Public License", "EPL-2.0", "EPL-1.0"),
    "gfdl": ("GNU Free Documentation License", "GFDL"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL-2.0", "GPL-3.0", "GPL"),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL",
    ),
    "mit": ("MIT License", "MIT", "Expat License"),
    "mpl": ("Mozilla Public License", "MPL-2.0", "MPL"),
    "public-domain": ("CC0 1.0", "CC0", "Unlicense", "Creative Commons Zero"),
}

# Templates for phrases that release a work under a named licence.
GRANT_TEMPLATES = (
    "Licensed under the {}",
    "This work is licensed under the {}",
    "Released under the {}",
    "Distributed under the {}",
    "Published under the {}",
    "Available under the {}",
    "under the terms of the {}",
    "subject to the terms of the {}",
    "Use of this source code is governed by the {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Sentences from standard licence texts and headers, plus common rights-reserved statements.
NOTICE_SENTENCES = {
    "apache": (
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ),
    "proprietary": (
        "All rights reserved",
        "Tous droits réservés",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Proprietary and confidential",
        "Unauthorized copying of this file is strictly prohibited",
        "No part of this publication may be reproduced",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work has been dedicated to the public domain",
    ),
}

# Text that often accompanies a notice but does not determine its licence family.
BOILERPLATE = (
    "",
    "",
    "Copyright (c) 2020 the authors",
    "version 2",
    "version 3",
    "see the LICENSE file for details",
    "you may not use this file except in compliance with the License",
    "as published by the Free Software Foundation",
    "This program is free software: you can redistribute it and/or modify it",
)

# Hard negatives: fictitious licences and ordinary sentences that share words with notices but belong to no family.
NEGATIVE_NAMES = (
    "Acme Public License",
    "Example Community License, Version 2.0",
    "General Terms",
    "Gambling Act",
)
NEGATIVE_SENTENCES = (
    "The general public was not admitted",
    "She renewed her fishing license in the spring",
    "All seats are reserved for members",
    "They studied at MIT and released an album",
    "The Apache server is available in version 2",
    "The commons were a creative place",
    "Human rights apply to all",
    "The domain is open to the public",
    "Permission was granted to use the hall free of charge",
)

# Shorter sentences, such as headings, are too generic to identify a licence.
_MIN_WORDS_PER_CLAUSE = 8
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n[^\w\n]*\n")


def build_grant_examples() -> list[tuple[str, str]]:
    """Return ``(family, text)`` for every grant template and licence name, labelling fictitious names as unknown."""
    names_by_family = LICENSE_NAMES | {UNKNOWN: NEGATIVE_NAMES}
    return [
        (family, template.format(name))
        for family, names in names_by_family.items()
        for name in names
        for template in GRANT_TEMPLATES
    ]


def build_notice_examples() -> list[tuple[str, str]]:
    """Return ``(family, text)`` for ``NOTICE_SENTENCES`` and the negative sentences, which are labelled as unknown."""
    sentences_by_family = NOTICE_SENTENCES | {UNKNOWN: NEGATIVE_SENTENCES}
    return [
        (family, sentence)
        for family, sentences in sentences_by_family.items()
        for sentence in sentences
    ]


def load_clauses() -> list[tuple[str, str]]:
    """Load distinct ``(family, sentence)`` pairs from the public licences and ordinary prose in ``license_texts``."""
    return sorted(
        {
            (family_dir.name, " ".join(words))
            for family_dir in resources.files(__package__)
            .joinpath("license_texts")
            .iterdir()
            for text_file in family_dir.iterdir()
            for sentence in _SENTENCE_END.split(text_file.read_text(encoding="utf-8"))
            if len(words := re.findall(r"\S*\w\S*", sentence)) >= _MIN_WORDS_PER_CLAUSE
        }
    )
