"""Text templates for detecting common licences by name or grant clause."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence text and the key phrases that any fuzzy match must contain."""

    label: str
    text: str
    key_phrases: tuple[str, ...]
    min_coverage: float = 0.8

    @classmethod
    def phrase(cls, label: str, text: str) -> "Template":
        """Create a template that requires an exact phrase match."""
        return cls(label, text, (text,), 1.0)


# Short names used to refer to a licence.
NAME_TEMPLATES = (
    Template.phrase("mit", "under the MIT license"),
    Template.phrase("apache-2", "Apache License, Version 2"),
    Template.phrase("cc-by-nc", "CC BY-NC"),
)
_LICENCE_ALIASES = {
    "agpl": ("AGPLv3", "AGPL-3.0", "GNU Affero General Public License"),
    "all-rights-reserved": ("All rights reserved",),
    "apache-2": (
        "Apache 2.0 license",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "BSD 2-Clause",
        "BSD 3-Clause",
        "BSD License",
        "SPDX-License-Identifier: BSD",
    ),
    "cc-by": tuple(
        f"{name} {version}"
        for name in ("CC BY", "Creative Commons Attribution")
        for version in ("2.0", "2.5", "3.0", "4.0")
    ),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial",),
    "cc-by-nc-nd": (
        "CC BY-NC-ND",
        "NonCommercial-NoDerivatives",
        "NonCommercial-NoDerivs",
    ),
    "cc-by-nc-sa": ("CC BY-NC-SA", "NonCommercial-ShareAlike"),
    "cc-by-nd": ("CC BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0",),
    "epl": ("Eclipse Public License",),
    "gfdl": ("GNU Free Documentation License",),
    "gpl-2": ("GPLv2", "GPL v2", "GPL-2.0", "GNU General Public License, version 2"),
    "gpl-3": ("GPLv3", "GPL v3", "GPL-3.0", "GNU General Public License, version 3"),
    "isc": ("ISC License",),
    "lgpl": (
        "LGPLv2",
        "LGPLv3",
        "LGPL-2.1",
        "LGPL-3.0",
        "GNU Lesser General Public License",
    ),
    "mit": ("MIT Licence", "MIT License", "SPDX-License-Identifier: MIT"),
    "mpl-2": ("MPL-2.0", "Mozilla Public License Version 2.0"),
}
ALIAS_TEMPLATES = tuple(
    Template.phrase(label, name)
    for label, names in _LICENCE_ALIASES.items()
    for name in names
)

# Opening sentences of licence texts and their standard notices.
GRANT_TEMPLATES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    *(
        Template(
            f"gpl-{version}",
            "you can redistribute it and/or modify it under the terms of the GNU General Public "
            f"License as published by the Free Software Foundation, either version {version}",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    Template(
        "zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event "
        "will the authors be held liable for any damages arising from the use of this software. "
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
        ("permission is granted to anyone", "redistribute it freely"),
    ),
    Template(
        "fsf-permissive",
        "Copying and distribution of this file, with or without modification, are permitted in any "
        "medium without royalty provided the copyright notice and this notice are preserved. This "
        "file is offered as-is, without any warranty",
        ("are permitted in any medium", "without royalty"),
    ),
)

TEMPLATES = NAME_TEMPLATES + ALIAS_TEMPLATES + GRANT_TEMPLATES
