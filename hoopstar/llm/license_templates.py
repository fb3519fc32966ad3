"""Phrase templates for detecting common licences and rights notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """One wording of a licence: mandatory phrases, plus optional ones that raise the score."""

    label: str
    mandatory: tuple[str, ...]
    supporting: tuple[str, ...] = ()


# Key phrases from the public licence texts and their standard short notices.
TEMPLATES = (
    Template("mit", ("under the MIT License",)),
    Template(
        "mit",
        (
            "Permission is hereby granted, free of charge",
            "permission notice shall be included",
        ),
        ("merge, publish, distribute, sublicense", 'the Software is provided "as is"'),
    ),
    Template("mit", ("SPDX-License-Identifier: MIT",)),
    Template(
        "apache-2",
        ("Apache License, Version 2",),
        ("Licensed under the Apache License", "except in compliance with the License"),
    ),
    Template("apache-2", ("SPDX-License-Identifier: Apache-2.0",)),
    Template("cc-by-nc", ("CC BY-NC",)),
    Template("cc-by-nc", ("Creative Commons Attribution-NonCommercial",)),
    Template("cc-by-sa", ("CC BY-SA",)),
    Template("cc-by-sa", ("Creative Commons Attribution-ShareAlike",)),
    Template("cc-by", ("CC BY 4.0",)),
    Template("cc-by", ("Creative Commons Attribution 4.0",)),
    Template("cc0", ("CC0 1.0",), ("Public Domain Dedication",)),
    Template("gpl-2", ("GNU General Public License, version 2",)),
    Template(
        "gpl-2", ("GNU General Public License as published", "version 2 of the License")
    ),
    Template("gpl-3", ("GNU General Public License, version 3",)),
    Template(
        "gpl-3", ("GNU General Public License as published", "version 3 of the License")
    ),
    Template(
        "lgpl", ("GNU Lesser General Public License",), ("Free Software Foundation",)
    ),
    Template(
        "agpl-3", ("GNU Affero General Public License",), ("Free Software Foundation",)
    ),
    Template("mpl-2", ("Mozilla Public License, v. 2.0",), ("This Source Code Form",)),
    Template("mpl-2", ("Mozilla Public License Version 2.0",)),
    Template(
        "bsd",
        (
            "Redistribution and use in source and binary forms",
            "must retain the above copyright",
        ),
        ("must reproduce the above copyright", "endorse or promote products"),
    ),
    Template("isc", ("distribute this software for any purpose with or without fee",)),
    Template(
        "unlicense", ("free and unencumbered software released into the public domain",)
    ),
    Template("all-rights-reserved", ("All rights reserved",)),
)
