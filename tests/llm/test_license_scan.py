from __future__ import annotations

from loadwarden.llm.license_scan import NOTICES, find_licenses


def test_phrases_and_notices(spark):
    mit = NOTICES["mit"]
    rows = [
        (0, "Released Under the MIT-License; under  the mit\nlicense"),
        (1, "cc by nc cc by nc, Apache License (version 2)"),
        (2, f"code\n\n{mit.upper()}\n\nmore"),
        (3, " ".join(mit.split()[: len(mit.split()) // 3])),
        (4, None),
        (5, ""),
        (6, "xcc by nc and cc by ncé 日本"),
        (7, "\n".join(mit.split()[3:]) + " license"),
    ]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id int, text string, score string")
    got = {r.doc_id: r for r in find_licenses(docs).collect()}
    places = {i: [tuple(p) for p in r.places] for i, r in got.items()}
    assert places[0] == [("mit", 2, 1, 5)]
    assert places[1] == [("apache-2", 1, 6, 6), ("cc-by-nc", 2, 0, 3)]
    assert all(places[i] == [] for i in range(2, 8))
    assert [got[i].license_words for i in (0, 1, 4, 5, 6)] == [9, 10, 0, 0, 8]
    assert {i for i, r in got.items() if r.notices == ["mit"]} == {2, 7}
    assert got[2].score == 1 and 0.8 <= got[7].score < 1 and got[3].score == 0
    assert find_licenses(docs.limit(0)).collect() == []


LAYOUTS = {
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
}


def test_notices_in_their_usual_layout(spark):
    other = "some words of another text that stand around it " * 15
    rows = [(label, before + text + after) for label, text in LAYOUTS.items() for before, after in (("", ""), (other + "\n\n", "\n\n" + other))]
    rows += [(label, text.replace("\n", "\n\n")) for label, text in LAYOUTS.items()]
    got = find_licenses(spark.createDataFrame(rows, "label string, text string")).collect()
    assert len(got) == 12 and all(r.notices == [r.label] for r in got)
