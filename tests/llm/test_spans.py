"""Personal data and secrets against plain pattern searches. All data in here is made up."""

import base64
import json
import re

from pyspark.sql import functions as F

from rivulet.llm import personal_data
from rivulet.llm.secret_scan import der_key, find_secrets, scan_secrets
from rivulet.llm.spans import listed, of_kinds

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "ann@example.com_x@mail.example.org ann@example.com.",
    "1.2.3.4.5.6.7.8 999.1.1.1 0255.001.1.1",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; +1 (743) 555-3824 é+49 30 1234 5678 9.",
    "🙂 a@b.c 4111-1111-1111-1111",
    "a." * 30_000 + "@",
    "9" * 50_000,
    "x@" + "a." * 20_000 + "b",
    "+" * 20_000,
    " a@b..c a@-.- +1--2",
]


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def plain_spans(text: str) -> str:
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(found))


def test_standard_forms_match_a_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    spans = personal_data.standard_spans(F.col("text"))
    named = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, PLAIN)), s["rank"] + 1), s["start"], s["end"]))
    for r in docs.select("text", F.array_join(named, ",").alias("found")).collect():
        assert r.found == plain_spans(r.text)


def test_judged_candidates(spark, odd_docs, no_docs):
    judge, thresholds = personal_data.train_judge(spark)
    held_out = personal_data._scored(judge, personal_data.labelled_candidates(spark).where("held_out")).toPandas()
    called = held_out.score >= held_out["rank"].map(thresholds).fillna(2)
    assert (called == (held_out.label == 1)).mean() > 0.95

    texts = ["call me on 555-123-4567, joe (at) example (dot) com", "order 123-4567890-1234567 of 2020-01-02", "tel. +1 (743) 555-3824"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r.spans for r in personal_data.find_personal_data(docs).select("id", listed(F.col("spans")).alias("spans")).collect()}
    assert found == {0: "number:11:23,masked_email:25:51", 1: "", 2: "phone:5:22"}
    assert [r.spans for r in personal_data.find_personal_data(odd_docs).collect()] == [[]] * 9
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_numbers_side_by_side(spark):
    # Made-up numbers, as in a list of contacts.
    lists = [
        ["415-555-0100", "415-555-0101"],
        ["123-45-6789", "(415) 555-0100"],
        ["415 555 0100", "415 555 0101", "415 555 0102"],
    ]
    rows = [(i, "call " + " ".join(numbers)) for i, numbers in enumerate(lists)] + [(3, "ssn 123-45-6789 12/03/1980")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.id: [rows[r.id][1][s.start : s.end] for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert [found[i] for i in range(3)] == lists and "123-45-6789" in found[3]


def der(tag: int, value: bytes) -> bytes:
    size = len(value)
    return bytes([tag]) + (bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2, "big")) + value


KEY = der(0x30, der(0x02, b"\x00") + der(0x02, bytes(range(1, 200))) + der(0x02, b"\x01\x00\x01"))


def test_secrets_are_confirmed_by_structure():
    token = base64.urlsafe_b64encode(json.dumps({"alg": "none", "typ": "JWT"}).encode()).decode().rstrip("=")
    key = base64.b64encode(KEY).decode()
    ssh = base64.b64encode((11).to_bytes(4, "big") + b"ssh-ed25519" + bytes(60)).decode()
    wrapped = "\n".join(key[i : i + 64] for i in range(0, len(key), 64))

    def kinds(text: str) -> list[str]:
        return [s.kind for s in find_secrets(text)]

    assert kinds(f"see {token}.e30.c2ln and") == ["token"]
    assert kinds(f"-----BEGIN KEY-----\n{wrapped}\n-----END KEY-----") == ["der"]
    assert kinds(f"{key}\nand prose goes on") == ["der"] and kinds(f"id {ssh} ann") == ["ssh"]
    assert kinds(KEY.hex()) == ["hex", "der"]
    broken = base64.b64encode(KEY[:-5] + b"12345678").decode()
    assert kinds(broken) == [] and not der_key(b"") and not der_key(b"\x30") and not der_key(b"\x30\x84\xff\xff\xff\xff")
    assert kinds("eyJhbGciOiJ.e30.x eyJ" + "x" * 50_000) == []


def test_keys_are_found_in_any_layout():
    # Made-up keys: the numbers in them count upwards.
    unpadded = der(0x30, der(0x02, b"\x00") + der(0x02, bytes(range(1, 201))) + der(0x02, b"\x01\x00\x01"))
    private = b"openssh-key-v1\x00" + bytes(range(150))
    for kind, data in (("der", KEY), ("der", unpadded), ("ssh", private)):
        key = base64.b64encode(data).decode()
        lines = [key[i : i + 64] for i in range(0, len(key), 64)]
        for line_break in ("\n", "\r\n", "\\n", "\\r\\n", "\n    ", "\n\t"):
            body = line_break.join(lines)
            text = f"key: -----BEGIN KEY-----{line_break}{body}{line_break}-----END KEY-----"
            assert [(s.kind, text[s.start : s.end]) for s in find_secrets(text)] == [(kind, body)]
    body = "\n".join(base64.b64encode(unpadded).decode()[i : i + 64].rstrip("=") for i in range(0, 284, 64))
    text = f"{body}\nand prose goes on"
    assert [(s.kind, text[s.start : s.end]) for s in find_secrets(text)] == [("der", body)]
    assert [s.kind for s in find_secrets(KEY.hex().upper())] == ["der"]
    assert [s.kind for s in find_secrets("MIIB" + "A" * 30 + "\n" + base64.b64encode(KEY).decode())] == ["der"]


def test_secret_patterns(spark, odd_docs, no_docs):
    text = "é TOKEN = \"abcdef\" secret = token: abcdefgh api_key:'x1_y2=z3' AKIA" + "A1" * 8 + " " + "0f" * 12
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = scan_secrets(docs).select(listed(of_kinds(F.col("spans"), ("assign", "access", "hex"))).alias("s")).first().s
    places = [(kind, text.index(start), length) for kind, start, length in (("assign", "TOKEN", 15), ("assign", "api_key", 17), ("access", "AKIA", 20), ("hex", "0f0f", 24))]
    assert found == ",".join(f"{k}:{at}:{at + n}" for k, at, n in places)
    assert [r.spans for r in scan_secrets(odd_docs).collect()] == [[]] * 9 and scan_secrets(no_docs).count() == 0


def test_long_text_full_of_numbers(spark):
    # Made up: 20,000 plain numbers before one address.
    text = "12 x 2023 " * 10_000 + "10.0.0.1"
    rows = spark.createDataFrame([(text,)], "text string")
    found = rows.select(personal_data.standard_spans(F.col("text")).alias("spans")).first().spans
    assert [(s.start, s.end) for s in found] == [(100_000, 100_008)]


def test_long_texts_full_of_beginnings():
    # Made up: nothing but starts of tokens and keys, which takes minutes if each is followed to the end.
    for start in ("eyJ", "MIMA" + "A" * 22 + " ", "MIMAQAACAQAA" + "A" * 22 + " "):
        assert find_secrets(start * 30_000) == []
    key = base64.b64encode(KEY).decode()
    text = ("MIMAQAACAQAA" + "A" * 22 + " ") * 1000 + key
    assert [(s.kind, text[s.start : s.end]) for s in find_secrets(text)] == [("der", key)]
