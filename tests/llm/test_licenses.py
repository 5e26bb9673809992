"""Licence notices as they stand in files: wrapped, and in their common wordings."""

from __future__ import annotations

from tablewright.llm import licenses

BSD = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files, to deal"""


def test_wrapped_notices_are_found(spark):
    texts = [BSD, MIT, "Licensed under the MIT License", *["word " * n + MIT.replace(" ", "\n") for n in range(1, 40)], "", "Licensed", "plain words\n" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.labels for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]
    assert got == ["bsd"] + ["mit"] * 41 + [""] * 3


def test_words_spread_over_a_long_line_still_count(spark):
    text = (" filler" * 20 + " ").join("all rights reserved permission is hereby granted free of charge to any person obtaining a copy of this software".split())
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licenses.scan_licenses(docs).first().labels == "mit,reserved"
