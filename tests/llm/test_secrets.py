import re
import zlib

from coverstats.llm import secrets
from tests.llm.texts import frame, mixed

# All credentials here are made up for the tests.
PIECES = ["password", "Secret", "token", "API_KEY", "apikey", '"', "'", " ", "=", ":", "abcdefgh12", "Tokentoken", "AKIA", "ABCDEF123456", "deadbeef" * 4, "é", "\n", "İ", "ſ", "x"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)


def plain(text):
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_spans_equal_plain_searches():
    for text in mixed(PIECES, 20_000, 12):
        if text:
            assert [s for s in secrets.find_secrets(text) if s[0] != "token"] == plain(text)


def with_checksum(body):
    left, digits = zlib.crc32(body.encode()), ""
    while left:
        left, digit = divmod(left, 62)
        digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"[digit] + digits
    return "ghp_" + body + digits.rjust(6, "0")


def test_access_tokens_need_a_valid_checksum():
    good = with_checksum("MadeUpForThisTest0123456789abc")
    bad = good[:-1] + ("A" if good[-1] != "A" else "B")
    assert secrets.find_secrets(f"é {good} {bad}") == [("token", 2, 42)]


def test_masking_joins_overlaps_and_keeps_other_columns(spark):
    texts = ["a password=" + "deadbeef" * 4 + " b", "clean", None, ""]
    docs = frame(spark, texts).selectExpr("doc_id", "text", "1 as secrets")
    assert [r.text for r in secrets.mask_secrets(docs).orderBy("doc_id").collect()] == ["a [secret] b", "clean", None, ""]
    assert secrets.mask_secrets(docs).columns == docs.columns
    assert [len(r.secrets) for r in secrets.scan_secrets(docs).orderBy("doc_id").collect()] == [2, 0, 0, 0]
    assert secrets.scan_secrets(docs.limit(0)).count() == 0
