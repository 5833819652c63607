"""Novelty scoring by a string's zstandard-compressed size, given its context and common identifiers."""

import random
import string
from functools import cache

import zstandard

# Words commonly used in identifiers and placeholders in code and configuration.
IDENTIFIER_WORDS = """
    access account address admin algorithm api application argument array auth authentication authorization backend
    base bearer bucket buffer build cache callback certificate change check class client code config configuration
    connection content context controller cookie create credentials current data database decode default delete
    description development directory dummy element enabled encode encrypted encryption endpoint environment error
    event example expected expiration factory field file filter format from function generate generator get global
    handler hash header here host identifier index information input insert instance internal invalid item key length
    list load local login manager master message method missing model module name new none number object option
    output parameter parse password path placeholder policy prefix private process production property provider public
    query random read redacted reference refresh replace request required reset resource response result sample secret
    secure security server service session set settings signature source static storage store string system target
    temporary test this timeout token type undefined unknown update user username valid validate value variable verify
    version with write your
""".split()

_COMPRESSION_LEVEL = 11
_DICTIONARY_BYTES = 16 << 10
_PIECE_BYTES = 40
# Very short input is stored uncompressed. A prefix of common letters absorbs a compressed block's fixed overhead.
_PRIMING_PREFIX = b"etaoinsrleatnoisreltaenosirteoanrsiel"


@cache
def identifier_dictionary() -> bytes:
    """Train a zstandard dictionary on synthetic identifiers in common naming styles.

    No corpus text is used, so the dictionary cannot contain secrets.
    """
    rng = random.Random(0)
    styles = [
        ("_", str.lower),
        ("-", str.lower),
        (".", str.lower),
        ("", str.title),
        ("_", str.upper),
    ]
    samples = [
        sep.join(map(case_fn, rng.sample(IDENTIFIER_WORDS, 12))).encode()
        for sep, case_fn in 200 * styles
    ]
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=200, d=6, level=_COMPRESSION_LEVEL
    )
    return (
        dictionary.as_bytes()
        + f"{string.digits}{string.ascii_letters} 1234567890".encode()
    )


def novelty_score(candidate: str, context: str) -> float:
    """Return the marginal compressed size per byte of ``candidate``: about 1 if random, 0.7 or less if predictable.

    The compressor is primed with the identifier dictionary and ``context``. Long candidates are compressed in
    chunks; otherwise zstandard would adapt to their alphabet and compress even random hex to half its size.
    """
    dictionary = zstandard.ZstdCompressionDict(
        identifier_dictionary() + context.encode()
    )
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False
    ).compress
    is_constant_name = candidate.isupper() and "_" in candidate
    content = (candidate.lower() if is_constant_name else candidate).encode()
    baseline_size = len(compress(_PRIMING_PREFIX))
    chunks = (
        content[start : start + _PIECE_BYTES]
        for start in range(0, len(content), _PIECE_BYTES)
    )
    # Subtract one byte to allow for rounding up to whole bytes.
    return (
        sum(len(compress(_PRIMING_PREFIX + chunk)) - baseline_size for chunk in chunks)
        - 1
    ) / len(content)
