"""Pure-Python reference implementations of the corpus operators, written for clarity rather than speed."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_periodic_runs(
    words: Sequence[str], min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for every periodic run, sorted by start and then period."""
    runs = []
    for period in range(1, len(words) // 2 + 1):
        match_mask = "".join(
            "y" if left == right else "n" for left, right in zip(words, words[period:])
        )
        for match in re.finditer(
            f"y{{{max(period, min_length - period)},}}", match_mask
        ):
            span = words[match.start() : match.end() + period]
            if not any(span[shift:] == span[:-shift] for shift in range(1, period)):
                runs.append((match.start(), len(span), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: Sequence[str], runs: Iterable[tuple[int, int, int]]) -> str:
    """Join the words into text, dropping everything after the first period of each run."""
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def trie_nodes(conversations: Mapping[int, Sequence[tuple[str, str]]]) -> list[tuple]:
    """Return one row per node of the conversation prefix trie.

    Each row holds the lowest member id, the depth, the parent's lowest member id, the member, child and leaf counts,
    the tokens saved, and the ids of the conversations that end at the node.
    """
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in members if node)
    leaf_counts, saved_tokens = Counter(), Counter()
    for node, conv_ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_tokens[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
            )
    rows = []
    for node, conv_ids in members.items():
        parent_id = members[node[:-1]][0] if node else None
        terminal_ids = [
            conv_id for conv_id in conv_ids if len(conversations[conv_id]) == len(node)
        ]
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent_id,
                len(conv_ids),
                child_counts[node],
                leaf_counts[node],
                saved_tokens[node],
                terminal_ids,
            )
        )
    return rows


class KneserNey:
    """Word n-gram language model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: Iterable[str | None], order: int) -> None:
        self.order = order
        ngram_counts = Counter(
            tokens[end - length : end]
            for tokens in map(self.tokens, texts)
            for end in range(2, len(tokens) + 1)
            for length in range(1, min(order, end) + 1)
        )
        self.occurrences = Counter(
            {
                ngram[0]: count
                for ngram, count in ngram_counts.items()
                if len(ngram) == 1
            }
        )
        continuation_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.following = defaultdict(dict)
        for ngram, count in ngram_counts.items():
            use_raw_count = len(ngram) == order or ngram[0] == "<S>"
            self.following[ngram[:-1]][ngram[-1]] = (
                count if use_raw_count else continuation_counts[ngram]
            )
        self.discounts = [self._discounts(length) for length in range(order)]
        self.totals = {
            context: sum(counts.values()) for context, counts in self.following.items()
        }
        self.freed = {
            context: sum(
                self.discounts[len(context)][min(count, 3)] for count in counts.values()
            )
            for context, counts in self.following.items()
        }

    @staticmethod
    def tokens(text: str | None) -> tuple[str, ...]:
        """Return the ASCII-lowercased words between BOS and EOS markers, which are uppercase to avoid collisions."""
        return "<S>", *split_words((text or "").encode().lower().decode()), "</S>"

    def _discounts(self, context_length: int) -> list[float]:
        counts_for_order = (
            counts
            for context, counts in self.following.items()
            if len(context) == context_length
        )
        n = Counter(count for counts in counts_for_order for count in counts.values())
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def probability(self, context: tuple[str, ...], word: str) -> float:
        """Return the probability of ``word`` given a context of at most ``order - 1`` tokens."""
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.occurrences) + 1)
        )
        if context not in self.following:
            return lower_order_prob
        count = self.following[context].get(word, 0)
        discount = self.discounts[len(context)][min(count, 3)]
        return (
            count - discount + self.freed[context] * lower_order_prob
        ) / self.totals[context]

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        """Return the token count, in-vocabulary count, and add-one unigram and Kneser-Ney log10 probabilities."""
        tokens = self.tokens(text)
        counts = [self.occurrences[token] for token in tokens[1:]]
        denominator = self.occurrences.total() + len(self.occurrences) + 1
        contexts = (
            tokens[max(0, end - self.order + 1) : end] for end in range(1, len(tokens))
        )
        log_prob = sum(
            math.log10(self.probability(context, word))
            for context, word in zip(contexts, tokens[1:])
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 1) / denominator) for count in counts),
            log_prob,
        )
