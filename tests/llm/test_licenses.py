import re

from commentpulse.llm.licenses import scan_licenses

# Made-up texts, and the labels a reader would give them.
TEXTS = {
    "Some prose.\nReleased under the MIT License.\nMore prose, MIT license again.": "mit",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under CC BY 4.0.": "cc-by",
    "Written by\nLicensed under CC BY-NC 4.0.\nfor all": "cc-by-nc",
    "Released under the Apache License.": "apache",
    "The album was released under the label's own license.": "",
    "the GNU General\nPublic License, version 3": "gpl",  # the phrase runs over a line end
    "mit licenses are not meant": "",
    "": "",
    None: "",
    " ".join(f"w{i}" for i in range(200_000)) + " Licensed under the Apache License, Version 2.0 " + "x " * 500: "apache",
    "Größe MIT License ÄÖ": "mit",
    "Released under the MIT License. Licensed under the Apache License, Version 2.0.": "apache,mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby\n"
    "granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
}


def test_labels_and_places(spark, table):
    texts = list(TEXTS)
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    got = scan_licenses(table(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for r, (doc_id, text) in zip(sorted(got, key=lambda r: (r.doc_id is None, r.doc_id)), sorted(rows, key=lambda r: (r[0] is None, r[0]))):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [i for p in ("mit license", "apache license", "general public license") for i in range(len(words))
              if words[i:i + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert r.labels == TEXTS[text], text
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_empty_table(table):
    assert scan_licenses(table([], "doc_id long, text string")).count() == 0


def test_wrapped_notices_are_found(table):
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions\nare met:")
    mit = ("# Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "# of this software and associated documentation files (the \"Software\"), to deal\n# in the Software without restriction")
    gpl = ("This program is free software: you can redistribute it and/or modify\n"
           "it under the terms of the GNU General Public License as published by\nthe Free Software Foundation")
    # Made-up prose around them; the German "mit" before a notice is no license.
    texts = [bsd, f"Some prose.\n\n{mit}\nMore prose.", gpl, f"{bsd}\n\n{bsd}",
             "Wir kommen mit\nLicensed under the Apache License, Version 2.0", "released\nunder\nthe terms of no license"]
    got = sorted(scan_licenses(table(list(enumerate(texts)), "doc_id long, text string")).collect(), key=lambda r: r.doc_id)
    assert [r.labels for r in got] == ["bsd", "mit", "gpl", "bsd", "apache", ""]
    assert [r.notice_blocks for r in got] == [1, 1, 1, 2, 1, 0]
    assert [r.score for r in got] == [1, 1, 1, 1, 1, 0]
