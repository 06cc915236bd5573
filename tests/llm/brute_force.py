"""Brute-force reference implementations of the corpus jobs. Documents are (id, text) pairs."""

import base64
import hashlib
import math
import os
import re
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby

import tiktoken

from clanlens.llm.jobs import RANK_FILE
from clanlens.llm.split_pattern import SPLIT_PATTERN


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def ngrams(items, length):
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[i : i + length] for i in range(len(items) - length + 1)]


def id_order(doc_id):
    return math.inf if doc_id is None else doc_id


def without_repeated_bytes(docs, length):
    """Yield (id, byte count, removed byte count, removed spans, kept bytes) per document."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(window for text in texts for window in ngrams(text, length))
    for (doc_id, _), text in zip(docs, texts):
        starts = [
            i for i, window in enumerate(ngrams(text, length)) if counts[window] > 1
        ]
        n_removed, spans, kept_bytes = _remove_spans(text, starts, length)
        yield doc_id, len(text), n_removed, spans, bytes(kept_bytes)


def without_repeated_passages(docs, length):
    """Yield (id, word count, removed word count, removed spans, kept text) per document."""
    min_doc_id = defaultdict(lambda: math.inf)
    for doc_id, text in docs:
        for window in ngrams(split_on_whitespace(text), length):
            min_doc_id[window] = min(min_doc_id[window], id_order(doc_id))
    for doc_id, text in docs:
        words = split_on_whitespace(text)
        starts = [
            i
            for i, ngram in enumerate(ngrams(words, length))
            if min_doc_id[ngram] < id_order(doc_id)
        ]
        n_removed, spans, kept_words = _remove_spans(words, starts, length)
        yield doc_id, len(words), n_removed, spans, " ".join(kept_words)


def _remove_spans(symbols, starts, length):
    mask = [False] * len(symbols)
    for start in starts:
        mask[start : start + length] = [True] * length
    runs = [
        list(run)
        for removed, run in groupby(range(len(mask)), mask.__getitem__)
        if removed
    ]
    kept_symbols = [symbol for symbol, removed in zip(symbols, mask) if not removed]
    return sum(mask), [(run[0], run[-1] + 1) for run in runs], kept_symbols


def find_secrets_by_pattern(text):
    """Return a (kind, start, end) span for each detected secret, sorted by start offset."""
    key_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    value_regex = "([a-z0-9+/_.=-]+)"
    text = text or ""
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(key_regex + value_regex, lower(text))
            if len(m[2]) >= 6
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def exact_duplicate_groups(docs):
    """Yield (id, canonical id, group size, kept flag, normalised text digest) per document."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups["".join(split_on_whitespace(text))].append(
            (-len(text or ""), id_order(doc_id), doc_id)
        )
    for normalised, members in groups.items():
        members.sort(key=lambda member: member[:2])
        for rank, (_, _, doc_id) in enumerate(members):
            yield doc_id, members[0][2], len(members), rank == 0, sha256(normalised)


def classify_url(url, rules):
    """Return (host, path, rule, verdict) using the most specific matching rule."""
    _, scheme_sep, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    host, path = (lower(host), slash + path) if scheme_sep else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def license_findings(text, notices, phrases, min_containment):
    """Return the word count, license phrase matches and license notice matches for a text."""
    words = alphanumeric_words(text)
    phrase_matches = [
        (pos, label)
        for label, phrase in phrases
        for pos, ngram in enumerate(ngrams(words, len(phrase.split())))
        if ngram == tuple(phrase.split())
    ]
    templates = [(label, alphanumeric_words(notice)) for label, notice in notices]
    stride = max(len(template) for _, template in templates)
    notice_matches = []
    for start in range(0, max(len(words) - stride, 1), stride):
        block = set(words[start : start + 2 * stride])
        for label, template in templates:
            containment = Fraction(len(block & set(template)), len(set(template)))
            if containment >= Fraction(str(min_containment)):
                notice_matches.append((start, label, float(containment)))
    return len(words), sorted(phrase_matches), sorted(notice_matches)


def contamination(docs, items, length=13):
    """Yield (id, word count, matched word positions, item ids, contaminated flag) per document."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric_words(text)
        for ngram in ngrams(words, min(length, len(words))) if words else ():
            ngram_index[ngram].add(item_id)
    sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in docs:
        words = alphanumeric_words(text)
        hit_positions = set()
        item_ids = set()
        for size in sizes:
            for pos, ngram in enumerate(ngrams(words, size)):
                if ngram in ngram_index:
                    hit_positions.update(range(pos, pos + size))
                    item_ids |= ngram_index[ngram]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, item_ids - {None})
        ), contaminated


def reference_encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_ids(docs):
    """Yield (id, packed token ids, token count) per document."""
    encoder = reference_encoder()
    for doc_id, text in docs:
        ids = encoder.encode_ordinary(text or "")
        yield doc_id, struct.pack(f"<{len(ids)}I", *ids), len(ids)


def near_duplicate_groups(docs, min_similarity, length=5):
    """Compare all pairs and yield (id, shingle count, minimum id in the connected component)."""
    doc_words = [split_on_whitespace(lower(text)) for _, text in docs]
    shingle_sets = [
        set(map(" ".join, ngrams(words, min(length, len(words))))) - {""}
        for words in doc_words
    ]
    threshold, labels = Fraction(str(min_similarity)), list(range(len(docs)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
                old, new = labels[i], labels[j]
                labels = (
                    [new if label == old else label for label in labels]
                    if old != new
                    else labels
                )
    for (doc_id, _), component, shingles in zip(docs, labels, shingle_sets):
        ids = [
            member_id
            for (member_id, _), label in zip(docs, labels)
            if label == component
        ]
        yield doc_id, len(shingles), min(ids, key=id_order)
