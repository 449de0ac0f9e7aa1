"""Default templates for license scanning: standard notices of common public licenses, keyed by SPDX identifier."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.sources.tables import create_local_df

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# License names as they appear in one-line notices, and the sentence templates they are substituted into.
_LICENSE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
} | {
    spdx_id: [f"the {name}, version {version}"]
    for spdx_id, (name, version) in _GNU_LICENSES.items()
}
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

# Grant clauses taken from the license texts.
_LICENSE_GRANTS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
    "in compliance with the License. You may obtain a copy of the License at",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
    "MPL was not distributed with this file, You can obtain one at",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
} | {
    spdx_id: _GNU_NOTICE.format(name=name, version=version)
    for spdx_id, (name, version) in _GNU_LICENSES.items()
}

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the notices as a DataFrame of ``license`` and ``text``. Add the full text of any license you need."""
    short_notices = [
        (spdx_id, template.format(name))
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for template in _NOTICE_TEMPLATES
    ]
    spdx_tags = [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_NAMES | _LICENSE_GRANTS
    ]
    rows = [
        *short_notices,
        *spdx_tags,
        *_LICENSE_GRANTS.items(),
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
    ]
    return create_local_df(spark, rows, "license string, text string")
