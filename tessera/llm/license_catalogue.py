"""Wordings by which texts state their licence: short forms, standard headers, full texts."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0 License"),
    "MIT": ("MIT License", "MIT/X11 License", "Expat License", "MIT"),
    "BSD": ("BSD License", "BSD-style License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"),
    "ISC": ("ISC License", "ISC"),
    "Zlib": ("zlib License", "zlib/libpng License", "Zlib"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0 1.0", "CC0 License", "Creative Commons Zero v1.0", "Creative Commons CC0"),
    "MPL-1.1": ("Mozilla Public License Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "LGPL-2.0": ("GNU Library General Public License version 2", "GNU Library General Public License"),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License 1.0", "EPL 1.0"),
    "EPL-2.0": ("Eclipse Public License v. 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0", "EPL 2.0"),
}
_GNU = {
    "GPL": ("General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("Lesser General Public License", ("2.0", "2.1", "3.0")),
    "AGPL": ("Affero General Public License", ("3.0",)),
    "GFDL": ("Free Documentation License", ("1.1", "1.2", "1.3")),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GRANTS = ("licensed under {}", "released under {}", "distributed under {}", "available under {}", "published under {}",
           "SPDX-License-Identifier: {}")
_MENTIONS = ("under the {}", "under a {}", "under an {}", "terms of the {}", "of this {}", "either the {}",
             "either of {}", "either of the {}", "or the {}")
_AMBIGUOUS = {"MIT", "ISC", "Zlib"}  # also names of other things: only a grant makes them a licence
_GNU_HEADER = ("is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
               "the Free Software Foundation; either version {version}{of} or (at your option) any later version.")
_OPENINGS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
}


def wordings() -> Iterator[tuple[str, str]]:
    """Every known wording with the SPDX id of its licence, or its family where no version is named."""
    for license, name in _names():
        for form in _GRANTS + _MENTIONS * (name not in _AMBIGUOUS):
            yield license, form.format(name)
    for family, (name, versions) in _GNU.items():
        for version in versions if family != "GFDL" else ():  # the header speaks of software
            for of in (" of the License,", ","):
                yield f"{family}-{version}", _GNU_HEADER.format(name=name, version=version.removesuffix(".0"), of=of)
    yield from _OPENINGS.items()
    for text in (files(__package__) / "license_texts").iterdir():
        yield text.name.removesuffix(".txt"), text.read_text(encoding="utf-8")


def _names() -> Iterator[tuple[str, str]]:
    for license, names in _NAMES.items():
        yield from ((license, name) for name in names)
    for family, (name, versions) in _GNU.items():
        yield from ((family, known) for known in (f"GNU {name}", f"GNU {family}", family))
        for version in versions:
            for number in {version, version.removesuffix(".0")}:
                for known in (f"GNU {name}", f"GNU {family}", family):
                    yield from ((f"{family}-{version}", known + way + number) for way in (" ", " v", " v. ", " version "))
                    yield f"{family}-{version}", f"version {number} of the {known}"
                yield f"{family}-{version}", f"{family}v{number}"
                yield f"{family}-{version}", f"GNU {family}v{number}"
    for kind, name in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield from ((f"CC-{kind}-{version}", known) for known in (
                f"CC {kind} {version}", f"Creative Commons {kind} {version}", f"Creative Commons {name} {version}",
                f"Creative Commons {name.replace('NonC', 'Non-C')} {version}"))
