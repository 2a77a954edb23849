"""Licence notices: families, damaged notices, and look-alikes that stay unknown."""

from seriesflow.llm.licences import fit_licences, scan_licences


def test_notices_are_found_and_other_texts_left_alone(spark):
    plain = [(100 + i, f"The {w} went to the market with all of its {w} friends and came back under the rain")
             for i, w in enumerate("cat dog hen fox owl bee ant elk cow pig".split() * 6)]
    cases = {
        "Some words.\n\nLicensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.\nMore.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "x\nLICENSED UNDER CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY 4.0": "CC-BY-4.0",
        "All rights reserved.": "proprietary",
        "licensed under the Apache License version": "Apache-2.0",
        "A poetic license under the stars": "unknown", "All the rights of the people": "unknown", "": "unknown",
        "word " * 100_000: "unknown"}
    rows = [*plain, *enumerate(cases), (None, None), (None, None)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, licence string")
    model = fit_licences(docs)
    found = scan_licences(docs, model).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: r.licence for r in found}
    assert {t[:60]: got[i] for i, t in enumerate(cases)} == {t[:60]: want for t, want in cases.items()}
    assert all(got[i] == "unknown" for i, _ in plain) and got[None] == "unknown"
    assert next(r for r in found if r.doc_id == 0).notices[0].paragraph == 1
    assert scan_licences(docs.limit(0), model).count() == 0


def test_relatives_wrapped_notices_and_long_texts_get_their_own_family(spark):
    plain = "The {0} went to the market with all of its {0} friends, as a matter of public interest, version after version. "
    cases = {
        "This file is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "You may use it under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0", "Licensed under CC BY 4.0": "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        " * Licensed under the Apache License,\n * Version 2.0 (the \"License\");": "Apache-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy was not distributed": "MPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "# SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0", "// SPDX-License-Identifier: MIT": "MIT",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": "ISC",
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as "
        "published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.": "GPL-3.0",
        plain.format("fox") * 300 + "Released under the MIT License. " + plain.format("owl") * 300: "MIT",
        "Licensed under the Apache License, Version 1.1": "unknown", "Licensed under CC BY 3.0": "unknown",
        "Their licence to fish in the public pond was version one of many.": "unknown"}
    rows = [(100 + i, plain.format(w)) for i, w in enumerate("cat dog hen fox owl bee ant elk cow pig".split())] + list(enumerate(cases))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.licence for r in scan_licences(docs, fit_licences(docs)).collect()}
    assert {t[:60]: got[i] for i, t in enumerate(cases)} == {t[:60]: want for t, want in cases.items()}
    assert all(got[i] == "unknown" for i, _ in rows if i >= 100)
