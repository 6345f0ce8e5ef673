"""Bit-by-bit reference implementation of the context-mixing model, using dictionary counts."""

import math
from collections import Counter, defaultdict
from functools import cache

from riskmart.llm import context_mixing as settings
from riskmart.llm.bit_predictors import FALSE_RECALL, CONTEXT_ORDERS, TAG_WEIGHTS
from tests.llm.brute_force import Documents, normalize_text
from tests.llm.conftest import make_texts

Bit = tuple[list[float], tuple, tuple]
"""A bit's mixer inputs, its gate, and the part of the gate that selects the calibration map."""


@cache
def hash_word(word: bytes) -> int:
    return int(make_texts(word).hashes()[0])


def compute_hash_tag(word: bytes) -> str:
    return f"{max(hash_word(word) >> 48, bool(word)):016b}"


def sigmoid(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))


def clip(value: float, limit: float) -> float:
    return max(-limit, min(value, limit))


class ContextCounts(Counter):
    def add(self, context, symbol: str) -> None:
        self.update((context, symbol[: length + 1]) for length in range(len(symbol)))

    def ways(self, context, prefix: str, self_count: int) -> tuple[int, int]:
        return (
            self[context, prefix] - self_count,
            self[context, prefix[:-1] + "10"[int(prefix[-1])]],
        )


def compute_log_odds_deltas(
    count: float, sibling_count: float, *higher_orders: tuple[int, int]
) -> list[float]:
    log_odds = [0, math.log(count / sibling_count)]
    for count, sibling_count in higher_orders:
        backoff = float(settings.BACKOFF)
        log_odds.append(
            math.log(
                (count + backoff * sigmoid(log_odds[-1]))
                / (sibling_count + backoff * sigmoid(-log_odds[-1]))
            )
        )
    return [current - previous for previous, current in zip(log_odds, log_odds[1:])]


def bucketize_counts(
    branch_counts: tuple[int, int], num_buckets: int, bits_per_bucket: int = 1
) -> int:
    return min(
        math.ceil(sum(branch_counts).bit_length() / bits_per_bucket), num_buckets - 1
    )


def code(symbols: list[tuple[int, list[Bit]]], initial_weights) -> list[float]:
    """Train one mixer on the count-weighted symbols and return each symbol's cost in bits."""
    weights = defaultdict(lambda: list(initial_weights))
    squared_gradients = Counter()
    hits = Counter()

    def mix(inputs, gate) -> tuple[float, int]:
        log_odds = clip(
            sum(w * x for w, x in zip(weights[gate], inputs)), settings.LIMIT
        )
        return log_odds, round(log_odds * settings.KNOTS_PER_NAT)

    for batch in settings.iter_minibatches([symbol for symbol in symbols if symbol[0]]):
        gradients = Counter()
        for count, (inputs, gate, map_key) in (
            (n, bit) for n, bits in batch for bit in bits
        ):
            log_odds, knot = mix(inputs, gate)
            hits[map_key, knot] += count
            for index, value in enumerate(inputs):
                gradients[gate, index] += count * sigmoid(-log_odds) * value
                squared_gradients[gate, index] += (
                    count * (sigmoid(-log_odds) * value) ** 2
                )
        for (gate, index), gradient in gradients.items():
            step = gradient / (settings.FIRST_EVIDENCE + squared_gradients[gate, index])
            weights[gate][index] += clip(step, settings.LARGEST_STEP)

    def compute_bit_cost(inputs, gate, map_key) -> float:
        log_odds, knot = mix(inputs, gate)
        knot_log_odds = knot / settings.KNOTS_PER_NAT
        correct = hits[map_key, knot] + settings.MAP_PRIOR * sigmoid(knot_log_odds)
        incorrect = hits[map_key, -knot] + settings.MAP_PRIOR * sigmoid(-knot_log_odds)
        return -math.log2(
            sigmoid(log_odds + math.log(correct / incorrect) - knot_log_odds)
        )

    return [sum(compute_bit_cost(*bit) for bit in bits) for _, bits in symbols]


def compute_num_shards(size: int, shard_size: int) -> int:
    return max(math.ceil(size / shard_size), min(1 + 4 * size // shard_size, 8))


def compute_spelling_costs(
    words: set[bytes], train_counts: Counter, shard_size: int
) -> Counter:
    def iter_byte_contexts(word: bytes):
        padded = b" " * max(CONTEXT_ORDERS) + word + b" "
        for end in range(max(CONTEXT_ORDERS), len(padded)):
            yield [
                padded[end - order : end] for order in CONTEXT_ORDERS
            ], f"{padded[end]:08b}"

    counts = ContextCounts()
    by_shard = defaultdict(list)
    costs = Counter()
    for contexts, byte in (
        step for word in train_counts for step in iter_byte_contexts(word)
    ):
        for context in contexts:
            counts.add(context, byte)
    num_shards = compute_num_shards(sum(len(word) + 1 for word in words), shard_size)
    for key, word in sorted(
        (hash_word(w) - (hash_word(w) >> 63 << 64), w) for w in words
    ):
        for position, (contexts, byte) in enumerate(iter_byte_contexts(word)):
            in_train, symbol = int(word in train_counts), []
            for length in range(1, 9):
                base, *higher_orders = (
                    counts.ways(context, byte[:length], in_train)
                    for context in contexts
                )
                gate = (
                    min(position, 3),
                    bucketize_counts(higher_orders[-2], 8, 2),
                    bucketize_counts(higher_orders[-1], 8),
                )
                symbol.append(
                    (
                        compute_log_odds_deltas(
                            base[0] + 0.1, base[1] + 0.1, *higher_orders
                        ),
                        gate,
                        gate[2:],
                    )
                )
            by_shard[key % num_shards].append((word, (in_train, symbol)))
    for shard in by_shard.values():
        symbol_words, symbols = zip(*shard)
        for word, cost in zip(symbol_words, code(symbols, [1] * len(CONTEXT_ORDERS))):
            costs[word] += cost
    return costs


def extract_token_events(text: str | None, in_train: int):
    """Yield the word, the predicted word and the count cell for each token."""
    words = [*normalize_text(text).split(), b""]
    successors = {}
    cue = 0
    streak = 1
    for position, word in enumerate(words):
        context = tuple(words[position - 2 : position]) if position >= 2 else position
        predicted, state = successors.get(context), (0, 0)
        if predicted is not None:
            state = (
                streak,
                16
                - (
                    int(compute_hash_tag(word), 2) ^ int(compute_hash_tag(predicted), 2)
                ).bit_length(),
            )
        yield word, predicted, (
            hash_word(words[position - 1]),
            compute_hash_tag(word),
            cue,
            *state,
            in_train,
        )
        successors[context], streak = word, (
            min(streak + 1, 4) if word == predicted else 1
        )
        for lead, *rest in (char.encode() for char in word.decode() if char > "\x7f"):
            cue = rest[0] if lead <= 0xC5 else lead


def compute_tag_costs(
    cells: Counter, hot_keys: set[int], novelty: int, num_shards: int
) -> dict:
    counts = ContextCounts()
    by_shard = defaultdict(dict)
    costs = {}
    for prev_hash, tag, cue, _, _, in_train in cells.elements():
        for context in ["overall", ("cue", cue), prev_hash] * in_train:
            counts.add(context, tag)

    def compute_prior(prefix: str) -> float:
        return novelty * (
            2.0 ** -len(prefix) + ("1" not in prefix) * (2.0**-8 - 2.0**-16)
        )

    for cell in sorted(cells):
        (prev_hash, tag, cue, streak, matched_bits, in_train), symbol = cell, []
        for bit in range(16):
            prefix = tag[: bit + 1]
            (count, sibling_count), *higher_orders = (
                counts.ways(context, prefix, in_train)
                for context in ("overall", ("cue", cue), prev_hash)
            )
            sibling = prefix[:-1] + "10"[int(prefix[-1])]
            inputs = compute_log_odds_deltas(
                count + compute_prior(prefix),
                sibling_count + compute_prior(sibling),
                *higher_orders,
            )
            active_streak = streak * (bit <= matched_bits)
            inputs.append(bool(active_streak) * (2 if bit < matched_bits else -2))
            gate = (
                bucketize_counts(higher_orders[0], 6, 2),
                bit // 4,
                active_streak,
                bucketize_counts(higher_orders[1], 16),
            )
            symbol.append((inputs, gate, gate[2:]))
        shard = (prev_hash + (prev_hash in hot_keys) * int(tag[:8], 2)) % num_shards
        by_shard[shard][cell] = in_train * cells[cell], symbol
    for symbols in by_shard.values():
        costs.update(zip(symbols, code(list(symbols.values()), TAG_WEIGHTS)))
    return costs


def scores(docs: Documents, is_training, shard_tokens: int) -> list[tuple]:
    """Return the log10 probability of each document."""
    tokens_by_doc = [
        list(extract_token_events(text, int(is_training(doc_id))))
        for doc_id, text in docs
    ]
    tokens = [token for doc_tokens in tokens_by_doc for token in doc_tokens]
    word_counts = Counter(word for word, _, _ in tokens)
    train_counts = Counter(word for word, _, cell in tokens if cell[-1])
    tag_counts = Counter(map(compute_hash_tag, train_counts.elements()))
    novelty = 1 + Counter(train_counts.values())[1]
    spelling_costs = compute_spelling_costs(
        set(word_counts), train_counts, shard_tokens
    )
    hot_keys = {
        hash_word(word)
        for word, count in word_counts.items()
        if count >= shard_tokens // 4
    }
    cells = Counter(cell for _, _, cell in tokens)
    tag_costs = compute_tag_costs(
        cells, hot_keys, novelty, compute_num_shards(len(tokens), shard_tokens)
    )

    def compute_probability(word: bytes, predicted: bytes | None, cell: tuple) -> float:
        in_train = cell[-1]
        word_prior = novelty * 2.0 ** -spelling_costs[word]
        tag_prior = max(word_prior, novelty * 2.0 ** (-16 if word else -8))
        prob_given_tag = (train_counts[word] - in_train + word_prior) / (
            tag_counts[compute_hash_tag(word)] - in_train + tag_prior
        )
        if predicted is not None and compute_hash_tag(predicted) == compute_hash_tag(
            word
        ):
            prob_given_tag = (
                1 - FALSE_RECALL if word == predicted else FALSE_RECALL * prob_given_tag
            )
        return 2.0 ** -tag_costs[cell] * prob_given_tag

    return [
        (doc_id, sum(math.log10(compute_probability(*token)) for token in doc_tokens))
        for (doc_id, _), doc_tokens in zip(docs, tokens_by_doc)
    ]
