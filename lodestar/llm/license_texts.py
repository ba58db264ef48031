"""Notices by which common licenses are granted, and how to tell them from relatives.

Many licenses share most of their words.  ``name`` is a regular expression for
what sets one apart, applied to lower-case words with one space around each.
"""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    label: str
    text: str
    name: str = ""


_GPL_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {0}"
    " as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied"
    " warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details.")
_GPL_FAMILY = {
    "gpl": ("GNU General Public License", "(?<! lesser| library| affero) general public license "),
    "lgpl": ("GNU Lesser General Public License", " (lesser|library) general public license "),
    "agpl": ("GNU Affero General Public License", " affero general public license "),
}
_RELEASED = {
    "apache": ("Apache License", " apache "), "bsd": ("BSD License", " bsd "),
    "isc": ("ISC License", " isc "), "mpl": ("Mozilla Public License", " mozilla "), **_GPL_FAMILY,
}
#: What follows "CC BY" and "Creative Commons Attribution" in each license.
_CC_PARTS = {
    "": ("(?!(nc|sa|nd) )", "(?!non ?commercial |share ?alike |no ?deriv)"),
    "-sa": ("sa ", "share ?alike "),
    "-nd": ("nd ", "no ?deriv(ative)?s "),
    "-nc": ("nc (?!(sa|nd) )", "non ?commercial (?!share ?alike |no ?deriv)"),
    "-nc-sa": ("nc sa ", "non ?commercial share ?alike "),
    "-nc-nd": ("nc nd ", "non ?commercial no ?deriv(ative)?s "),
}

NOTICES = [
    # The Boost grant holds nearly all of these words, but neither "associated" nor "files".
    Notice("text:mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
           " and associated documentation files", " (associated|files) "),
    Notice("text:mit", "to deal in the Software without restriction, including without limitation the rights to use, copy,"
           " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to"
           " whom the Software is furnished to do so, subject to the following conditions"),
    Notice("text:mit", "The above copyright notice and this permission notice shall be included in all copies or"
           " substantial portions of the Software", " substantial portions "),
    Notice("text:boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of"
           " the software and accompanying documentation covered by this license", " accompanying documentation "),
    Notice("text:apache", "Licensed under the Apache License, Version 2.0", " apache "),
    Notice("text:apache", "Unless required by applicable law or agreed to in writing, software distributed under the"
           " License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or"
           " implied. See the License for the specific language governing permissions and limitations under the License."
           " Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the"
           " License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", " apache "),
    Notice("text:bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"
           " provided that the following conditions are met: Redistributions of source code must retain the above copyright"
           " notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce"
           " the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or"
           " other materials provided with the distribution."),
    Notice("text:bsd", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
           " bsd "),
    Notice("text:mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of"
           " the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
           " mozilla public license "),
    Notice("text:isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
           " is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
           " with or without fee "),
    Notice("text:epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public"
           " License", " eclipse "),
    Notice("text:unlicense", "This is free and unencumbered software released into the public domain", " unencumbered "),
    Notice("text:zlib", "Permission is granted to anyone to use this software for any purpose, including commercial"
           " applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    Notice("text:cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring"
           " rights to this work"),
    *[Notice(f"text:{k}", f"This work is licensed under the {full}, version 3", name) for k, (full, name) in _GPL_FAMILY.items()],
    *[Notice(f"text:{k}", _GPL_NOTICE.format(full), name) for k, (full, name) in _GPL_FAMILY.items()],
    # "mit" alone is a German word.
    Notice("text:released-mit", "Released under the MIT License", " under (the )?mit | mit licen[cs]e "),
    *[Notice(f"text:released-{k}", f"Released under the {full}", f" released.*{name}") for k, (full, name) in _RELEASED.items()],
    *[Notice(f"text:cc-by{k}", f"Licensed under CC BY{k.upper()} 4.0", f" (cc|commons) by {short}")
      for k, (short, _) in _CC_PARTS.items()],
    *[Notice(f"text:cc-by{k}", "This work is licensed under a Creative Commons Attribution 4.0 International License",
             f" commons attribution {long}") for k, (_, long) in _CC_PARTS.items()],
]
