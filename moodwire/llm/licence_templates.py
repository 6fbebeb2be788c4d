"""Built-in licence templates: standard notices and distinctive paragraphs of public licences."""

# Maps each SPDX identifier to the notice texts that declare that licence.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission.",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal."],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

# The GNU licences share the same notice texts, differing only in name and version.
for _identifier, _name, _version in [
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]:
    TEMPLATES[_identifier] = [
        f"Licensed under the GNU {_name}, version {_version}.",
        f"GNU {_name} Version {_version}",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the GNU {_name} as published by the Free Software Foundation, either version "
        f"{_version} of the License, or (at your option) any later version.",
    ]

# Generate the Creative Commons templates from each licence's code and conditions.
for _code, _conditions in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    TEMPLATES[f"CC-{_code}-4.0"] = [
        f"Licensed under CC {_code} 4.0.",
        f"This work is licensed under a Creative Commons {_conditions} 4.0 International License.",
    ]

# Notices that grant no rights. They often appear alongside a licence, which takes precedence.
RIGHTS_RESERVED_IDS = ("LicenseRef-All-Rights-Reserved",)


def template_rows() -> list[tuple[str, str]]:
    """Return a (`licence`, `text`) row for each template and each licence's SPDX tag."""
    return [
        (licence, text)
        for licence, texts in TEMPLATES.items()
        for text in [*texts, f"SPDX-License-Identifier: {licence}"]
    ]
