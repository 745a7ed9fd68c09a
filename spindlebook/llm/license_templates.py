"""Text templates for detecting licenses and rights-reserved notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for `label`. A span matches if 1 - word edit distance / word count is at least `min_similarity`."""

    name: str
    label: str
    text: str
    min_similarity: float = 0.8


# Phrases matched word for word anywhere in a document.
KEY_PHRASES = (
    LicenseTemplate("cc-by phrase", "cc-by", "CC BY", 1.0),
    LicenseTemplate("gpl phrase", "gpl", "General Public License", 1.0),
    LicenseTemplate("reserved phrase", "reserved", "All rights reserved", 1.0),
)

# Standard short names of common licenses.
LICENSE_NAMES = (
    LicenseTemplate("agpl name", "agpl", "Affero General Public License", 1.0),
    LicenseTemplate("apache name", "apache", "Apache License", 1.0),
    LicenseTemplate("bsd name", "bsd", "BSD License", 1.0),
    LicenseTemplate("cc-by name", "cc-by", "Creative Commons Attribution", 1.0),
    LicenseTemplate("cc-by-nc name", "cc-by-nc", "CC BY-NC", 1.0),
    LicenseTemplate("cc-by-nd name", "cc-by-nd", "CC BY-ND", 1.0),
    LicenseTemplate("cc-by-sa name", "cc-by-sa", "CC BY-SA", 1.0),
    LicenseTemplate("cc0 name", "cc0", "CC0 1.0", 1.0),
    LicenseTemplate("lgpl name", "lgpl", "Lesser General Public License", 1.0),
    LicenseTemplate("mit name", "mit", "MIT License", 1.0),
    LicenseTemplate("mpl name", "mpl", "Mozilla Public License", 1.0),
)

# The opening sentences of common licenses or their standard file headers.
LICENSE_NOTICES = (
    LicenseTemplate(
        "apache notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License.",
    ),
    LicenseTemplate(
        "bsd notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    LicenseTemplate(
        "gpl notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    LicenseTemplate(
        "mit notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseTemplate(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

STANDARD_TEMPLATES = KEY_PHRASES + LICENSE_NAMES + LICENSE_NOTICES
