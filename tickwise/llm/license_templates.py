"""What licences look like in texts: short notices, file headers and whole licence texts.

Licences that differ in a few words only, such as the versions and variants of one
family, are all listed, so that none is taken for another.
"""

from __future__ import annotations

from importlib import resources

#: Notices, file headers and typical passages by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied. See the License for the specific language governing permissions and limitations "
        "under the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the "
        "NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF "
        "licenses this file to You under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "MPL-2.0": [
        "This work is subject to the terms of the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0",
    ],
}

#: Kind, version and date of the GNU licences by SPDX identifier.
GNU = {
    "GPL-1.0": ("General", "1", "February 1989"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}

#: Name of the wording that does not tell which licence is meant.
UNNAMED = ""

#: What the Creative Commons licences of version 4.0 are called.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def gnu_terms(kind: str) -> str:
    return f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"


def gnu_notices(kind: str, version: str, date: str) -> list[str]:
    name = f"GNU {kind} Public License"
    terms = gnu_terms(kind)
    header = (f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at your "
              "option) any later version.")
    return [
        f"This work is licensed under the {name}, version {version}.",
        f"Licensed under the {name} v{version}.",
        header,
        f"{terms} version {version} as published by the Free Software Foundation.",
        f"{header} This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
        f"the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. "
        f"You should have received a copy of the {name} along with this program. If not, see https://www.gnu.org/licenses/.",
        f"{name} Version {version}, {date}",
    ]


def creative_commons_notices(code: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under CC {code} 4.0.",
        f"Creative Commons {name} 4.0 International License",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    ]


def license_texts() -> dict[str, str]:
    """The whole text of each licence by SPDX identifier."""
    files = resources.files(__package__).joinpath("license_texts").iterdir()
    return {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in files if f.name.endswith(".txt")}


def all_templates() -> dict[str, list[str]]:
    notices = (NOTICES | {name: gnu_notices(*of) for name, of in GNU.items()}
               | {f"CC-{code}-4.0": creative_commons_notices(code, name) for code, name in CREATIVE_COMMONS.items()})
    texts = license_texts()
    no_version = [f"{gnu_terms(kind)} as published by the Free Software Foundation" for kind, _, _ in GNU.values()]
    return {name: [*of_name, texts[name]] for name, of_name in notices.items()} | {UNNAMED: no_version}
