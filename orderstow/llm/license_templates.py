"""Default phrase and notice templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A labeled text to search for. Phrases must match word for word, while notices allow fuzzy matches."""

    label: str
    text: str
    is_phrase: bool = False


# Unversioned names of the four most common license families.
FAMILY_PHRASES = (
    LicenseTemplate("gpl", "GNU General Public License", is_phrase=True),
    LicenseTemplate("apache", "Apache License", is_phrase=True),
    LicenseTemplate("cc-by", "CC BY", is_phrase=True),
    LicenseTemplate("mit", "MIT License", is_phrase=True),
)

# Phrases that identify a specific version or restriction.
DETAIL_PHRASES = (
    LicenseTemplate("gpl-2.0", "General Public License, version 2", is_phrase=True),
    LicenseTemplate("gpl-3.0", "General Public License, version 3", is_phrase=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", is_phrase=True),
    LicenseTemplate("agpl", "GNU Affero General Public License", is_phrase=True),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0", is_phrase=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", is_phrase=True),
    LicenseTemplate("cc-by-nd", "CC BY-ND", is_phrase=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", is_phrase=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", is_phrase=True),
)

# Opening text of the standard notices that these public licenses ask users to include.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
    ),
)

DEFAULT_TEMPLATES = (*FAMILY_PHRASES, *DETAIL_PHRASES, *NOTICES)
