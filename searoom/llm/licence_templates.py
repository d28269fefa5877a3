"""Text templates for common licences, each with the key phrases required for a match."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """One text variant of the licence ``label``. A match must contain all ``key_phrases`` word for word."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Maps phrases to licence family labels. These phrases match anywhere in a text.
MENTION_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Names used for each licence in one-line notices.
_LICENCE_NAMES = {
    "mit": ("MIT License",),
    "isc": ("ISC License",),
    "apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "bsd-2-clause": ("BSD 2-Clause License",),
    "bsd-3-clause": ("BSD 3-Clause License",),
    "mpl-2.0": ("Mozilla Public License 2.0",),
    "epl-2.0": ("Eclipse Public License 2.0",),
    "bsl-1.0": ("Boost Software License, Version 1.0",),
    "cc0-1.0": ("CC0 1.0 Universal",),
}
# (family label, full name, versions) for each GNU licence.
_GNU_LICENCES = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
)
# Maps each Creative Commons licence code to its full name.
_CREATIVE_COMMONS_VARIANTS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# Opening text of licences and standard headers.
_GRANT_TEMPLATES = (
    LicenceTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    LicenceTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        ("for any purpose", "with or without fee", "hereby granted"),
    ),
    LicenceTemplate(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        ("apache license", "2.0", "in compliance with"),
    ),
    LicenceTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice""",
        ("source and binary forms", "are permitted", "must retain"),
    ),
    LicenceTemplate(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
        ("mozilla public license", "2.0"),
    ),
    LicenceTemplate(
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions""",
        (
            "granted to anyone",
            "including commercial applications",
            "redistribute it freely",
        ),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
    LicenceTemplate(
        "all-rights-reserved", "All rights reserved.", ("all rights reserved",)
    ),
)


def _build_default_templates() -> tuple[LicenceTemplate, ...]:
    templates = list(_GRANT_TEMPLATES)
    names_by_label = dict(_LICENCE_NAMES)
    for family, name, versions in _GNU_LICENCES:
        for version in versions:
            label = f"{family}-{float(version)}"
            names_by_label[label] = (f"{name}, version {version}", f"{name} v{version}")
            header = f"""is free software: you can redistribute it and/or modify it under the terms of the {name} as
                published by the Free Software Foundation, either version {version} of the License"""
            templates.append(
                LicenceTemplate(label, header, (name, f"version {version}"))
            )
    for code, name in _CREATIVE_COMMONS_VARIANTS.items():
        for version in ("3.0", "4.0"):
            names_by_label[f"cc-{code}-{version}"] = (
                f"CC {code} {version}",
                f"Creative Commons {name} {version}",
            )
    for label, aliases in names_by_label.items():
        templates += [
            LicenceTemplate(label, f"Licensed under the {name}", (name,))
            for name in aliases
        ]
        templates.append(
            LicenceTemplate(
                label, f"SPDX-License-Identifier: {label}", (f"identifier {label}",)
            )
        )
    return tuple(templates)


TEMPLATES = _build_default_templates()
