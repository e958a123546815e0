import textwrap

from stationflow.llm.licenses import TEXTS, license_scan

from .conftest import ODD_TEXTS


def test_own_statement_then_nearest_directory(spark):
    files = {"LICENSE": "The MIT License (MIT)", "a/COPYING": "This work is licensed under the GNU General Public License, version 3.",
             "a/b/x.txt": "code", "a/y.txt": "first line\n# Licensed under the Apache License, Version 2.0.\nmore",
             "c/d/z.txt": "a licence to fish in the river behind the mill is sold here", "top.txt": None}
    rows = [*files.items(), (None, "code"), ("a/b/x.txt", "code"), *((f"odd/{i}", t) for i, t in enumerate(ODD_TEXTS))]
    df = spark.createDataFrame([(p, t, "clash") for p, t in rows], "path string, text string, license string")
    out = license_scan(df).collect()
    assert len(out) == len(rows)
    got = {r.row.path: (r.license, r.origin, r.origin_dir) for r in out}
    assert got["LICENSE"] == ("MIT", "stated", None) and got["a/y.txt"] == ("Apache-2.0", "stated", None)
    assert got["a/b/x.txt"] == ("GPL-3.0", "inherited", "a") and got["c/d/z.txt"] == ("MIT", "inherited", "")
    assert got["top.txt"] == ("MIT", "inherited", "") and got[None] == (None, None, None)
    assert license_scan(df.limit(0)).count() == 0


def test_whole_texts_wrapped_statements_and_unknown_licences(spark):
    wrap = lambda text, mark="": "\n".join(mark + line for line in textwrap.wrap(text, 70))
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
           "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.")
    files = {"LICENSE": "The MIT License (MIT)", "b2/LICENSE": "Copyright (c) 2020, The Mill\n\n" + wrap(TEXTS["BSD-2-Clause"]),
             "b3/LICENSE": "Copyright (c) 2020, The Mill\nAll rights reserved.\n\n" + wrap(TEXTS["BSD-3-Clause"]), "b3/x.c": "code",
             "m/x.c": "/* Copyright 2020 The Mill\n" + wrap(mpl, " * ") + " */\nint main;", "m/y.py": wrap(mpl, "# ") + "\nimport os",
             "h/x.py": wrap(TEXTS["BSD-2-Clause"], "# ") + "\nimport os",
             "own/LICENSE": "You may look at this code on Sundays only.", "own/a/x.c": "code", "n/NOTICE": "Made at the mill.", "n/x.c": "code"}
    df = spark.createDataFrame([*files.items()], "path string, text string")
    got = {r.row.path: (r.license, r.origin, r.origin_dir) for r in license_scan(df).collect()}
    assert got["b2/LICENSE"] == ("BSD-2-Clause", "stated", None) and got["b3/LICENSE"] == ("BSD-3-Clause", "stated", None)
    assert got["b3/x.c"] == ("BSD-3-Clause", "inherited", "b3") and got["h/x.py"] == ("BSD-2-Clause", "stated", None)
    assert got["m/x.c"] == got["m/y.py"] == ("MPL-2.0", "stated", None)
    assert got["own/LICENSE"] == got["own/a/x.c"] == (None, None, None) and got["n/x.c"] == ("MIT", "inherited", "")


def test_similar_licences_are_told_apart(spark):
    gpl = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
           "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    headers = {
        "GPL-2.0": gpl.format("General Public License", 2), "GPL-3.0": gpl.format("General Public License", 3),
        "LGPL-2.1": gpl.format("Lesser General Public License", "2.1"), "LGPL-3.0": gpl.format("Lesser General Public License", 3),
        "AGPL-3.0": gpl.format("Affero General Public License", 3), "CC-BY-4.0": cc.format(""), "CC-BY-SA-4.0": cc.format("-ShareAlike"),
        "CC-BY-NC-4.0": cc.format("-NonCommercial"), "CC-BY-ND-4.0": cc.format("-NoDerivatives"),
        "CC-BY-NC-SA-4.0": cc.format("-NonCommercial-ShareAlike"), "CC-BY-NC-ND-4.0": cc.format("-NonCommercial-NoDerivatives"),
        "Apache-1.1": "The Apache Software License, Version 1.1", "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the License)",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
               "that the above copyright notice and this permission notice appear in all copies.",
        "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License)",
        "GPL-2.0-only": "SPDX-License-Identifier: GPL-2.0-only", "BSD-2-Clause": "/* SPDX-License-Identifier: BSD-2-Clause */",
        "MIT OR Apache-2.0": "// SPDX-License-Identifier: MIT OR Apache-2.0\n// Licensed under the Apache License, Version 2.0",
    }
    rows = [(f"{i}/x.c", "# " + text + "\ncode") for i, text in enumerate(headers.values())]
    rows += [("none/x.c", "# This work is licensed under the terms that its maker likes, version 7."), ("old/x.c", "# GNU General Public License version 1")]
    got = {r.row.path: r.license for r in license_scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {**{f"{i}/x.c": name for i, name in enumerate(headers)}, "none/x.c": None, "old/x.c": None}
