"""Licence notice templates and the labelled training paragraphs generated from them."""

import random
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

UNKNOWN = "unknown"

# Ordered from most to least restrictive.
FAMILIES = (
    "cc-by-nc",
    "cc-by-nd",
    "agpl",
    "gpl",
    "lgpl",
    "mpl",
    "cc-by-sa",
    "cc-by",
    "apache",
    "bsd",
    "mit",
    "public-domain",
    # Ranked last because "All rights reserved" is often followed by an open licence grant.
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """Text that identifies a licence `family` and, if the version is unambiguous, an SPDX id."""

    family: str
    spdx_id: str | None
    text: str


# SPDX prefix, versions and name aliases for each licence family.
_CC_VERSIONS = ("2.0", "3.0", "4.0")
_VERSIONED_LICENSES = (
    ("apache", "Apache", ("2.0",), ("Apache License", "Apache Software License")),
    ("gpl", "GPL", ("2.0", "3.0"), ("GNU General Public License", "GNU GPL")),
    ("lgpl", "LGPL", ("2.1", "3.0"), ("GNU Lesser General Public License", "GNU LGPL")),
    ("agpl", "AGPL", ("3.0",), ("GNU Affero General Public License", "GNU AGPL")),
    ("mpl", "MPL", ("1.1", "2.0"), ("Mozilla Public License",)),
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_FAMILIES = {
    "BY": "cc-by",
    "BY-SA": "cc-by-sa",
    "BY-ND": "cc-by-nd",
    "BY-NC": "cc-by-nc",
    "BY-NC-SA": "cc-by-nc",
    "BY-NC-ND": "cc-by-nc",
}


def _generate_name_templates() -> Iterator[LicenseTemplate]:
    for family, prefix, versions, names in _VERSIONED_LICENSES:
        yield from (LicenseTemplate(family, None, name) for name in names)
        for version in versions:
            spdx_id, short_version = f"{prefix}-{version}", version.removesuffix(".0")
            aliases = [
                spdx_id,
                f"{prefix}v{short_version}",
                f"{names[0]}, version {short_version}",
            ]
            aliases += [
                f"{names[0]} {version}",
                *(f"{name} v{short_version}" for name in names),
            ]
            yield from (LicenseTemplate(family, spdx_id, alias) for alias in aliases)
    for terms, family in _CC_FAMILIES.items():
        expanded_terms = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        names = (f"CC {terms}", f"Creative Commons {expanded_terms}")
        yield from (LicenseTemplate(family, None, name) for name in names)
        url = f"creativecommons.org/licenses/{terms}"
        for name, version in product((*names, url), _CC_VERSIONS):
            yield LicenseTemplate(family, f"CC-{terms}-{version}", f"{name} {version}")


NAME_TEMPLATES = (
    *_generate_name_templates(),
    LicenseTemplate("mit", "MIT", "MIT License"),
    LicenseTemplate("mit", "MIT", "Expat License"),
    LicenseTemplate("bsd", None, "BSD License"),
    LicenseTemplate("bsd", None, "BSD-style license"),
    LicenseTemplate("bsd", "BSD-2-Clause", "BSD 2-Clause"),
    LicenseTemplate("bsd", "BSD-2-Clause", "Simplified BSD License"),
    LicenseTemplate("bsd", "BSD-3-Clause", "BSD 3-Clause"),
    LicenseTemplate("bsd", "BSD-3-Clause", "New BSD License"),
    LicenseTemplate("public-domain", "CC0-1.0", "CC0"),
    LicenseTemplate("public-domain", "CC0-1.0", "Creative Commons Zero"),
    LicenseTemplate("public-domain", "Unlicense", "Unlicense"),
)

# Excerpts from the standard notices that the licences recommend, plus common boilerplate.
STATEMENT_TEMPLATES = (
    LicenseTemplate("mit", "MIT", "License: MIT"),
    LicenseTemplate("mit", "MIT", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "apache",
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License",
    ),
    LicenseTemplate(
        "bsd",
        None,
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "mpl",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    *(
        LicenseTemplate(
            family,
            f"{prefix}-{version}",
            f"you can redistribute it and/or modify it under the terms of the {names[0]} as "
            "published by the Free Software Foundation, either version "
            f"{version.removesuffix('.0')} of the License, or (at your option) any later version",
        )
        for family, prefix, versions, names in _VERSIONED_LICENSES
        for version in versions
        if names[0].startswith("GNU")
    ),
    LicenseTemplate(
        "public-domain",
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("public-domain", None, "dedicated to the public domain"),
    LicenseTemplate("public-domain", None, "This work is in the public domain"),
    LicenseTemplate("proprietary", None, "All rights reserved"),
    LicenseTemplate("proprietary", None, "Alle Rechte vorbehalten"),
    LicenseTemplate("proprietary", None, "Tous droits réservés"),
    LicenseTemplate("proprietary", None, "Todos los derechos reservados"),
    LicenseTemplate("proprietary", None, "Proprietary and confidential"),
    LicenseTemplate(
        "proprietary", None, "No part of this publication may be reproduced"
    ),
)

_GRANTS = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This project is distributed under the terms of the {}; see the file COPYING for details.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "Unless otherwise noted, the text of this page is available under {}.",
    "You may share and adapt these data in accordance with the {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Photo by the author ({})",
    "Dieser Text steht unter der Lizenz {}.",
    "Ce contenu est disponible sous licence {}.",
    "Esta obra se publica bajo licencia {}.",
)
_COPYRIGHT_PREFIXES = (
    "",
    "",
    "Copyright 2019 The Authors. ",
    "© 2004 Example Press, Inc. ",
)
_RIGHTS_RESERVED_NOTICE = "Copyright (c) 2011 Example Ltd. All rights reserved. "

# Negative examples: unsupported licences, and prose that only shares vocabulary with notices.
_OTHER_LICENSE_NAMES = (
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Eclipse Public License, version 2",
    "GNU Free Documentation License",
    "Open Database License",
    "Open Government Licence v3.0",
    "SIL Open Font License 1.1",
    "same terms as the original",
    "general conditions of sale",
)
_HARD_NEGATIVES = (
    "She studied physics at MIT and later taught there.",
    "Wir fahren mit dem Zug und kommen mit den Kindern.",
    "The Apache server writes its log to this file.",
    "Apache leaders met the general in public.",
    "You need a valid driving license to rent a car.",
    "The restaurant is licensed under the local alcohol act.",
    "All seats are reserved for members.",
    "The treaty protects the human rights of all people.",
    "The museum opens to the general public in May.",
    "A gnu is a large antelope.",
    "Version 2.0 of the software was released under great pressure.",
    "Version 3 adds a new source form, and version 4.0 drops it.",
    "Register a domain for your public site.",
    "Send it by mail and cc the editor.",
    "The House of Commons praised the creative industries.",
    "Attribution of the painting is uncertain.",
    "The tool runs on Linux and BSD systems.",
    "Entry is free of charge to any person under twelve.",
    "Permission was granted to modify the building, provided that the conditions are met.",
    "No part of this work is finished, and you may not use this room.",
)


def generate_labelled_paragraphs(
    notices_per_family: int, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate (family, paragraph) pairs: `notices_per_family` for each family, plus negatives.

    Licence names are inserted into random grant phrases and long statements are trimmed at both
    ends. Both are augmented with copyright lines and unrelated sentences. Each template is also
    included verbatim, so that the classifier recognises it in unseen contexts.
    """
    rng = random.Random(seed)

    def generate_notice(template: LicenseTemplate) -> str:
        if template in NAME_TEMPLATES:
            return rng.choice(_GRANTS).format(template.text)
        words = template.text.split()
        trim_size = len(words) // 10
        return " ".join(
            words[
                rng.randint(0, trim_size) : len(words) - rng.randint(0, 3 * trim_size)
            ]
        )

    def add_context(text: str, prefixes: tuple[str, ...]) -> str:
        distractor = rng.choice(_HARD_NEGATIVES) if rng.random() < 0.25 else ""
        return f"{rng.choice(prefixes)}{text} {distractor}"

    paragraphs = []
    for family in FAMILIES:
        templates = [
            template
            for template in (*NAME_TEMPLATES, *STATEMENT_TEMPLATES)
            if template.family == family
        ]
        prefixes = (
            _COPYRIGHT_PREFIXES
            if family == "proprietary"
            else (*_COPYRIGHT_PREFIXES, _RIGHTS_RESERVED_NOTICE)
        )
        notices = [
            generate_notice(templates[i % len(templates)])
            for i in range(notices_per_family)
        ]
        paragraphs += [(family, add_context(text, prefixes)) for text in notices]
        paragraphs += [
            (family, template.text) for template in templates for _ in range(2)
        ]
    other_notices = [
        grant.format(name) for grant, name in product(_GRANTS, _OTHER_LICENSE_NAMES)
    ]
    paragraphs += [
        (UNKNOWN, add_context(text, _COPYRIGHT_PREFIXES))
        for text in (*other_notices, *_HARD_NEGATIVES * 6)
    ]
    return paragraphs + [(UNKNOWN, "")] * notices_per_family
