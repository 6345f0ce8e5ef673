"""Brute-force reference implementations of the corpus operators, for small test inputs."""

import hashlib
import math
import re
import struct
from collections import Counter, defaultdict
from itertools import combinations

from tokenizers import Tokenizer

from riskmart.llm.token_counts import WordPieces
from riskmart.llm.tokenizer import read_tokenizer

Documents = list[tuple[int | None, str | None]]


def normalize_text(text: str | None) -> bytes:
    return (text or "").encode().lower()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def exact_duplicates(docs: Documents) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[normalize_text(text)].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text))
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = normalize_text(text).split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def similar_documents(
    docs: Documents, width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingle_sets[i]), min(components[i]), len(components[i]))
        for i in shingle_sets
    ]


def compute_contamination(
    docs: Documents, benchmark_items: Documents, ngram_size: int = 10
) -> list[tuple]:
    def split_words(text):
        return tuple(
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", normalize_text(text))
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    rows = []
    for doc_id, text in docs:
        words, matched_positions, matched_ids = split_words(text), set(), set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        ids = sorted(str(item_id) for item_id in matched_ids if item_id is not None)
        rows.append(
            (doc_id, len(words), len(matched_positions), ids, bool(matched_positions))
        )
    return rows


def token_ids(docs: Documents, path: str | None = None) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer(path))
    texts = [text or "" for _, text in docs]
    return [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def count_greedy_subwords(word: bytes, vocabulary: WordPieces) -> int:
    """Count subwords by greedy longest match; return 0 if the word cannot be fully tokenized."""
    start = count = 0
    while start < len(word):
        pieces = vocabulary.continuing if start else vocabulary.opening
        ends = range(min(len(word), start + 130), start, -1)
        end = next((end for end in ends if word[start:end] in pieces), None)
        if end is None:
            return 0
        start, count = end, count + 1
    return count


def compute_unigram_scores(docs: Documents, is_training) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*normalize_text(text).split(), None]) for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            not is_training(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def find_repeated_words(docs: Documents, min_words: int = 50) -> dict[int, set[int]]:
    """Return each document's word positions in ``min_words``-grams also found under a lower ID."""
    seen_ngrams, positions_by_doc = set(), {}
    for doc_id, text in sorted(docs):
        words = normalize_text(text).split()
        ngrams = [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen_ngrams]
        positions_by_doc[doc_id] = {
            pos for start in starts for pos in range(start, start + min_words)
        }
        seen_ngrams.update(ngrams)
    return positions_by_doc


def compute_leaf_hash(row: tuple) -> str:
    values = [None if value is None else str(value).encode() for value in row]
    return sha256(
        b"".join(b"-" if v is None else b"%d:%s" % (len(v), v) for v in values)
    )


def _build_merkle_tree(
    digests: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in digests], range(len(digests))
    while len(digests) > 1:
        groups = [
            digests[start : start + fanout] for start in range(0, len(digests), fanout)
        ]
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // fanout], position % fanout
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        digests = [sha256("".join(group).encode()) for group in groups]
        positions = [position // fanout for position in positions]
    return digests[0], proofs


def verify_copy(
    rows: list[tuple], copied_rows: list[tuple], fanout: int = 16
) -> list[tuple]:
    """Verify each copied row against the Merkle tree of the original rows.

    Each row starts with an ID and a source. The two lists are aligned by index.
    """
    leaves_by_source = defaultdict(list)
    for row, copied_row in zip(rows, copied_rows):
        leaves_by_source[row[1]].append(
            (
                row[0] is not None,
                row[0],
                compute_leaf_hash(row),
                compute_leaf_hash(copied_row),
            )
        )
    sources = sorted(
        leaves_by_source,
        key=lambda source: (source is not None, (source or "").encode()),
    )
    leaf_groups = [sorted(leaves_by_source[source]) for source in sources]
    subtrees = [
        _build_merkle_tree([leaf[2] for leaf in leaves], fanout)
        for leaves in leaf_groups
    ]
    root, subroot_proofs = (
        _build_merkle_tree([subroot for subroot, _ in subtrees], fanout)
        if rows
        else (None, [])
    )
    results = []
    for leaves, (subroot, proofs), subroot_proof in zip(
        leaf_groups, subtrees, subroot_proofs
    ):
        for (_, doc_id, leaf_hash, node_hash), proof in zip(leaves, proofs):
            for left, right in proof + subroot_proof:
                node_hash = sha256((left + node_hash + right).encode())
            proof_hash = sha256("".join(map("".join, proof + subroot_proof)).encode())
            results.append(
                (
                    doc_id,
                    leaf_hash,
                    subroot,
                    root,
                    proof_hash,
                    node_hash,
                    node_hash == root,
                )
            )
    return results


def extract_char_ngrams(text: str, order: int = 4) -> list[str]:
    letters = "".join(char.lower()[0] if char.isalpha() else " " for char in text)
    padded = "\0" * (order - 1) + "".join(f"{word} " for word in letters.split())
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def cross_entropy(text: str, training_texts: list[str], order: int = 4) -> float:
    """Return bits per character under an interpolated Kneser-Ney model of the training texts."""
    count_tables = [
        Counter(
            ngram for doc in training_texts for ngram in extract_char_ngrams(doc, order)
        )
    ]
    while len(count_tables) < order:
        count_tables.append(Counter(ngram[1:] for ngram in count_tables[-1]))

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 1 / 4096
        counts = count_tables[order - len(ngram)]
        lower_order_prob = compute_probability(ngram[1:])
        context_counts = [
            count for key, count in counts.items() if key[:-1] == ngram[:-1]
        ]
        mass = (
            max(counts[ngram] - 0.75, 0) + 0.75 * len(context_counts) * lower_order_prob
        )
        return mass / sum(context_counts) if context_counts else lower_order_prob

    ngrams = extract_char_ngrams(text, order)
    return -sum(math.log2(compute_probability(ngram)) for ngram in ngrams) / len(ngrams)


def compute_cnn_score(text: str | None, model) -> float:
    """Score 128-byte chunks (stride 112) with 8-byte filters (stride 2) and mean/max pooling."""
    data = list((text or "").encode())
    data += [256] * (128 - len(data))
    features = []
    for chunk_start in [*range(0, len(data) - 128, 112), len(data) - 128]:
        activations = [
            sum(
                model.embedding[data[pos + n]] @ model.filters[8 * n : 8 * n + 8]
                for n in range(8)
            )
            for pos in range(chunk_start, chunk_start + 121, 2)
        ]
        maxima = map(max, zip(*activations))
        features.append(
            [
                max(float(value + bias), 0)
                for value, bias in zip(maxima, model.thresholds)
            ]
        )
    per_filter = list(zip(*features))
    pooled = [
        *(sum(values) / len(values) for values in per_filter),
        *map(max, per_filter),
    ]
    logit = sum(value * float(weight) for value, weight in zip(pooled, model.output))
    return 1 / (1 + math.exp(-logit - model.bias[0]))
