"""Text templates for common license names and license notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A template for the license ``label``. A match must contain all ``required`` phrases and no ``forbidden`` ones.

    If ``required`` is empty, the full wording is required, which suits templates that are just a license name.
    """

    label: str
    wording: str
    required: tuple[str, ...] = ()
    forbidden: tuple[str, ...] = ()


FAMILY_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Opening sentences of standard license notices, followed by licenses that are matched by name.
_NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "zlib",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original "
        "software",
        ("must not be misrepresented",),
    ),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)


def _build_gpl_templates() -> list[LicenseTemplate]:
    wordings = (
        "under the GNU General Public License, version {}",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version {} of the License",
    )
    return [
        LicenseTemplate(
            f"gpl-{version}.0",
            wording.format(version),
            ("gnu general public", f"version {version}"),
        )
        for version in (2, 3)
        for wording in wordings
    ]


def _build_creative_commons_templates() -> list[LicenseTemplate]:
    """Build short and full-name templates for each CC variant, rejecting matches followed by another condition."""
    full_names = {
        "by": "Attribution",
        "nc": "NonCommercial",
        "sa": "ShareAlike",
        "nd": "NoDerivatives",
    }
    templates = []
    for conditions in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
        for prefix, names in (
            ("CC", {code: code for code in full_names}),
            ("Creative Commons", full_names),
        ):
            parts = [names[code] for code in conditions.split("-")]
            forbidden = tuple(f"{parts[-1]} {name}" for name in names.values())
            templates.append(
                LicenseTemplate(
                    f"cc-{conditions}",
                    f"{prefix} {'-'.join(parts)}",
                    forbidden=forbidden,
                )
            )
    return templates


def _build_spdx_templates() -> list[LicenseTemplate]:
    labels = (
        "mit",
        "apache-2.0",
        "gpl-2.0",
        "gpl-3.0",
        "lgpl",
        "agpl",
        "bsd",
        "isc",
        "mpl-2.0",
        "unlicense",
    )
    return [
        LicenseTemplate(label, f"SPDX-License-Identifier: {label}") for label in labels
    ]


TEMPLATES = (
    *FAMILY_TEMPLATES,
    *_NOTICE_TEMPLATES,
    *_build_gpl_templates(),
    *_build_creative_commons_templates(),
    *_build_spdx_templates(),
)
