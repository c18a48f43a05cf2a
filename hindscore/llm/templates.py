"""Induce a wrapper from one host's pages and use it to extract their articles.

The pages' DOM trees are merged into one by simple tree matching (Yang, 1991), with unmatched nodes
inserted (Zhai and Liu, 2005). Text that is constant at a node is template text. Nodes whose text
varies are slots, and the slot with the most prose across the host is the article. Menus, adverts
and comments vary too, so they are detected by link density, by markup, and by being many small
records rather than one large one. Host statistics override a name that only suggests boilerplate,
and an article is never classified as template merely because the host has duplicates of it.

Every decision uses sums over all of the host's pages, so pages can be aggregated under any partitioning.
"""

import json
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from statistics import fmean
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from hindscore.llm.dom import MARKED, PLAIN, SUSPECT, Page, Shape

# Template text must appear in at least this fraction and this number of the distinct pages with text at its node.
MIN_TEMPLATE_SHARE, MIN_TEMPLATE_PAGES = 0.8, 3
# A block with fewer non-link characters is treated as a date, counter or label rather than a sentence.
MIN_SENTENCE_CHARS = 40
# A slot with a higher link density is treated as a menu.
MAX_LINK_SHARE = 0.7
# Weights of a block's prose in its ancestors' scores, innermost first, and the multiplier for prose under the title.
CREDIT, TITLE_BONUS = (1.0, 0.5, 0.25), 4

# Boilerplate elements with these names may contain a heading or a teaser, but never the page's article.
NON_WRAPPER_NAMES = {
    "nav",
    "aside",
    "header",
    "masthead",
    "banner",
    "footer",
    "comments",
    "related",
}
# These elements can be part of an article, but never its container.
NON_ARTICLE_TAGS = {"#text", "h1", "hgroup", "ul", "ol", "dl"}

# Number of matched nodes for each pair of subtree ids whose roots have the same label.
MatchSizes = dict[tuple[int, int], int]


class Node:
    """A node of a page's tree or of a wrapper."""

    def __init__(self, label: str):
        self.label, self.children = label, []


class BlockSummary(NamedTuple):
    """Metadata for a text block: its index among the page's blocks, its node, and its text's hash and length."""

    at: int
    node: int
    text: int
    chars: int
    link_chars: int

    def is_sentence(self) -> bool:
        """Return whether the block has enough non-link text to be prose."""
        return self.chars - self.link_chars >= MIN_SENTENCE_CHARS


class SlotStats(NamedTuple):
    """Statistics for one wrapper node, aggregated over a host's distinct pages.

    ``texts`` maps each text hash to its page count, and may omit texts too rare to be part of the template.
    """

    n_pages: int
    chars: int
    link_chars: int
    texts: Mapping[int, int]

    def is_menu(self) -> bool:
        """Return whether the slot's text is mostly links."""
        return self.link_chars > MAX_LINK_SHARE * self.chars

    def is_template(self, text_hash: int) -> bool:
        """Return whether the text appears in enough of the slot's pages to be part of the template."""
        return self.texts.get(text_hash, 0) >= max(
            MIN_TEMPLATE_PAGES, MIN_TEMPLATE_SHARE * self.n_pages
        )

    def holds_prose(self) -> bool:
        """Return whether the slot averages at least a sentence of non-link text per page."""
        return self.chars - self.link_chars >= MIN_SENTENCE_CHARS * self.n_pages


EMPTY_SLOT_STATS = SlotStats(0, 0, 0, {})


def digest(value: object) -> int:
    """Return a signed 64-bit hash of a text, a shape or any other JSON-serializable value."""
    return xxh3_64_intdigest(json.dumps(value).encode()) - (1 << 63)


def _greedy_matching(
    rows: list[int], columns: list[int], sizes: MatchSizes
) -> list[tuple[int, int]] | None:
    """Match each row to the next of its top-scoring columns. Return this optimal matching, or None if order prevents it."""
    max_sizes = Counter()
    for (row_subtree, _), size in sizes.items():
        max_sizes[row_subtree] = max(max_sizes[row_subtree], size)
    pairs, remaining_columns = [], enumerate(columns)
    for row, row_subtree in enumerate(rows):
        if max_sizes[row_subtree]:
            column = next(
                (
                    i
                    for i, column_subtree in remaining_columns
                    if sizes.get((row_subtree, column_subtree))
                    == max_sizes[row_subtree]
                ),
                None,
            )
            if column is None:
                return None
            pairs.append((row, column))
    return pairs


def _max_weight_matching(
    rows: list[int], columns: list[int], sizes: MatchSizes
) -> list[tuple[int, int]]:
    """Return the index pairs of the maximum-weight matching, by linear-space dynamic programming (Hirschberg, 1975)."""
    row_codes, column_codes = (
        {subtree: i for i, subtree in enumerate(set(subtrees), 1)}
        for subtrees in zip(*sizes)
    )
    encoded_columns = np.array([column_codes.get(subtree, 0) for subtree in columns])
    pair_weights = defaultdict(dict)
    for (row_subtree, column_subtree), size in sizes.items():
        # One more matched node outweighs all position penalties combined, so positions only break ties.
        pair_weights[row_subtree][column_codes[column_subtree]] = (
            size * (len(rows) + len(columns)) * min(len(rows), len(columns))
        )

    def score_row(row: int, column_indices: np.ndarray) -> np.ndarray:
        weights = np.zeros(len(column_codes) + 1, np.int64)
        weights[list(pair_weights[rows[row]])] = list(pair_weights[rows[row]].values())
        return weights[encoded_columns[column_indices]] - column_indices - row

    def score_prefixes(
        row_indices: list[int], column_indices: np.ndarray
    ) -> np.ndarray:
        best = np.zeros(len(column_indices) + 1, np.int64)
        for row in row_indices:
            best[1:] = np.maximum.accumulate(
                np.maximum(best[1:], best[:-1] + score_row(row, column_indices))
            )
        return best

    def align(
        row_indices: list[int], column_indices: np.ndarray
    ) -> list[tuple[int, int]]:
        if not len(column_indices):
            return []
        if len(row_indices) == 1:
            scores = score_row(row_indices[0], column_indices)
            return (
                [(row_indices[0], int(column_indices[scores.argmax()]))]
                if scores.max() > 0
                else []
            )
        upper = row_indices[: len(row_indices) // 2]
        lower = row_indices[len(row_indices) // 2 :]
        split = (
            score_prefixes(upper, column_indices)
            + score_prefixes(lower[::-1], column_indices[::-1])[::-1]
        ).argmax()
        return align(upper, column_indices[:split]) + align(
            lower, column_indices[split:]
        )

    return align(
        [row for row, subtree in enumerate(rows) if subtree in row_codes],
        np.flatnonzero(encoded_columns),
    )


def _match_children(
    rows: list[int], columns: list[int], sizes: MatchSizes
) -> tuple[int, list[tuple[int, int]]]:
    """Return the total size and index pairs of the maximum order-preserving matching of two full lists of subtrees.

    Ties go to the earliest matching. If one list fits into the other, a single greedy pass is enough.
    """
    if (pairs := _greedy_matching(rows, columns, sizes)) is None:
        transposed = _greedy_matching(
            columns,
            rows,
            {(right, left): size for (left, right), size in sizes.items()},
        )
        pairs = (
            [(row, column) for column, row in transposed]
            if transposed
            else _max_weight_matching(rows, columns, sizes)
        )
    return sum(sizes[rows[row], columns[column]] for row, column in pairs), pairs


def _match_forms(
    subtrees: list[tuple], roots: tuple[int, int]
) -> dict[tuple[int, int], tuple]:
    """Match the children of two subtrees and of all pairs below them. A subtree is a label and its children's ids."""
    matchings, stack = {}, [(roots, None)]
    while stack:
        pair, child_pairs = stack.pop()
        if pair in matchings:
            continue
        (_, *rows), (_, *columns) = subtrees[pair[0]], subtrees[pair[1]]
        if child_pairs is None:
            by_label = defaultdict(list)
            for column in set(columns):
                by_label[subtrees[column][0]].append(column)
            child_pairs = [
                (row, column)
                for row in set(rows)
                for column in by_label[subtrees[row][0]]
            ]
            stack += [
                (pair, child_pairs),
                *((child_pair, None) for child_pair in child_pairs),
            ]
        else:
            matchings[pair] = _match_children(
                rows,
                columns,
                {
                    child_pair: 1 + matchings[child_pair][0]
                    for child_pair in child_pairs
                },
            )
    return matchings


def match_trees(left: Node, right: Node) -> list[tuple[Node, Node]]:
    """Return the largest set of same-label node pairs that preserves ancestry and order (simple tree matching).

    Structurally identical subtrees, such as the rows of a table, are compared only once. Subtrees whose
    root label does not occur in ``left`` cannot match and are skipped.
    """
    if left.label != right.label:
        return []
    nodes = [left]
    for node in nodes:
        nodes += node.children
    labels, nodes, children = {node.label for node in nodes}, [left, right], {}
    for node in nodes:
        children[node] = [child for child in node.children if child.label in labels]
        nodes += children[node]
    subtrees, subtree_ids = {}, {}
    for node in reversed(nodes):
        subtree_ids[node] = subtrees.setdefault(
            (node.label, *map(subtree_ids.get, children[node])), len(subtrees)
        )

    matchings = _match_forms(list(subtrees), (subtree_ids[left], subtree_ids[right]))
    pairs = []
    stack = [(left, right)]
    while stack:
        left_node, right_node = stack.pop()
        pairs.append((left_node, right_node))
        _, index_pairs = matchings[subtree_ids[left_node], subtree_ids[right_node]]
        stack += [
            (children[left_node][row], children[right_node][column])
            for row, column in reversed(index_pairs)
        ]
    return pairs


def _build_tree(shape: Shape) -> list[Node]:
    """Build a tree from a shape and return its nodes, root first."""
    nodes = [Node(label) for _, label, _ in shape]
    for node, (parent, _, _) in zip(nodes[1:], shape[1:]):
        nodes[parent].children.append(node)
    return nodes


def merged(shapes: Iterable[Shape]) -> Shape:
    """Merge shapes into one wrapper tree by aligning each in turn and inserting its unmatched nodes in position."""
    wrapper = Node("#root")
    for shape in shapes:
        matches = dict(match_trees(_build_tree(shape)[0], wrapper))
        for node, wrapper_node in matches.items():
            insertions, last_match, index = {}, None, 0
            for child in node.children:
                if child in matches:
                    last_match = matches[child]
                else:
                    insertions.setdefault(last_match, []).append(child)
            for last_match, new_children in insertions.items():
                index = (
                    wrapper_node.children.index(last_match, index) + 1
                    if last_match
                    else 0
                )
                wrapper_node.children[index:index] = new_children
    entries, stack = [], [(-1, wrapper)]
    while stack:
        parent, node = stack.pop()
        stack += [(len(entries), child) for child in reversed(node.children)]
        entries.append((parent, node.label, PLAIN))
    return tuple(entries)


def align_shapes(wrapper: Shape, shapes: Iterable[Shape]) -> Iterator[list[int] | None]:
    """For each shape, yield its nodes' wrapper slots followed by their pools, or None if any node is unmatched.

    Same-label siblings are matched left to right, so a notice after a varying number of paragraphs maps to many
    slots. The texts of such siblings are therefore also counted in a shared *pool*, a slot with a negative id.
    """
    wrapper_nodes = _build_tree(wrapper)
    slot_ids = {node: i for i, node in enumerate(wrapper_nodes)}
    pool_ids = dict(slot_ids)
    sibling_groups = defaultdict(list)
    for node, (parent, label, _) in zip(wrapper_nodes, wrapper):
        if label == "#text":
            sibling_groups[wrapper[parent]].append(node)
    for text_nodes in sibling_groups.values():
        pool_ids.update(
            dict.fromkeys(
                text_nodes if len(text_nodes) > 1 else [], -slot_ids[text_nodes[0]]
            )
        )
    for page_nodes in map(_build_tree, shapes):
        matches = dict(match_trees(page_nodes[0], wrapper_nodes[0]))
        all_matched = len(matches) == len(page_nodes)
        yield (
            [
                slots[matches[node]]
                for slots in (slot_ids, pool_ids)
                for node in page_nodes
            ]
            if all_matched
            else None
        )


class Layout:
    """Node properties derived from a page's markup, shared by all pages with the same shape.

    Lists are indexed by node number. ``inside`` is the range covering a node and its descendants, ``repeats``
    is true if a sibling has its label, and ``around`` holds the nearest enclosing elements scored for its prose.
    """

    def __init__(self, shape: Shape):
        self.key = digest(shape)
        self.labels = [label for _, label, _ in shape]
        self.tags = [label.partition(" ")[0] for _, label, _ in shape]
        sibling_counts = Counter(shape)
        self.repeats = [sibling_counts[entry] > 1 for entry in shape]
        self.parents = [parent for parent, _, _ in shape]
        ends = list(range(1, len(shape) + 1))
        for node in range(len(shape) - 1, 0, -1):
            ends[self.parents[node]] = max(ends[self.parents[node]], ends[node])
        self.inside = [range(node, end) for node, end in enumerate(ends)]
        self.around, self.is_marked = [(0,)], [False]
        for node, parent in enumerate(self.parents[1:], 1):
            ancestors = self.around[parent]
            self.around.append(
                ancestors
                if self.tags[node] in NON_ARTICLE_TAGS
                else (node, *ancestors[: len(CREDIT)])
            )
            self.is_marked.append(
                self.is_marked[parent] or self.tags[node] in ("article", "main")
            )

        containers = self._frames()
        self.is_furniture = [False]
        self.is_suspect = [False]
        self.article = [None]
        for node, (parent, _, mark) in enumerate(shape[1:], 1):
            mark = PLAIN if node in containers else mark
            self.is_suspect.append(
                self.is_suspect[parent]
                if self.tags[node] == "#text"
                else mark == SUSPECT
            )
            is_title = self.tags[node] == "h1" and self.article[parent] is not None
            self.is_furniture.append(
                not is_title and (self.is_furniture[parent] or mark == MARKED)
            )
            is_article = self.tags[node] == "article" and not self.is_furniture[node]
            self.article.append(node if is_article else self.article[parent])

    def _frames(self) -> set[int]:
        """Return the elements enclosing the article, which are not boilerplate even with a class like "sidebar"."""
        can_contain_article = [True]
        for parent, label in zip(self.parents[1:], self.labels[1:]):
            can_contain_article.append(
                can_contain_article[parent]
                and NON_WRAPPER_NAMES.isdisjoint(label.split())
            )

        def find_first(tag: str, root: int) -> int | None:
            return next(
                (
                    node
                    for node in self.inside[root]
                    if self.tags[node] == tag and can_contain_article[node]
                ),
                None,
            )

        main_node = find_first("main", 0) or 0
        content_node = (
            find_first("h1", main_node) or find_first("article", main_node) or main_node
        )
        return {
            container
            for container, subtree in enumerate(self.inside)
            if content_node in subtree
        }

    def is_title(self, block: BlockSummary) -> bool:
        """Return whether a block is a top-level heading."""
        return self.tags[self.parents[block.node]] == "h1"


def summarise_blocks(page: Page, layout: Layout) -> list[BlockSummary]:
    """Return a summary of each block that the page's markup does not identify as boilerplate."""
    return [
        BlockSummary(
            i, block.node, digest(block.text), len(block.text), block.link_chars
        )
        for i, block in enumerate(page.blocks)
        if not layout.is_furniture[block.node]
    ]


def deduplication_key(blocks: list[BlockSummary], layout: Layout) -> tuple[int, int]:
    """Return a content hash shared by duplicates of an article, and the page's rank among them.

    Duplicates would make the article look like template text, so only the one with the smallest rank is counted.
    Pages with the same sentences are duplicates, regardless of the dates and labels between those sentences.
    """
    article_blocks = [
        block for block in blocks if layout.article[block.node] is not None
    ] or blocks
    sentences = [
        block for block in article_blocks if block.is_sentence()
    ] or article_blocks
    return digest([block.text for block in sentences]), digest([layout.key, blocks])


def emit_slot_counts(
    blocks: list[BlockSummary], slots: list[int]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield a page's partial counts as (slot, text hash, pages, chars, link chars), counting the page once per slot."""
    slot_blocks = (
        (slots[block.node + offset], block)
        for block in blocks
        for offset in (0, len(slots) // 2)
    )
    seen_slots = set()
    for (slot, text_hash), block in {
        (slot, block.text): block for slot, block in slot_blocks
    }.items():
        yield slot, text_hash, int(
            slot not in seen_slots
        ), block.chars, block.link_chars
        seen_slots.add(slot)


def _find_duplicated_article(
    candidates: list[BlockSummary], varying_blocks: list[BlockSummary], layout: Layout
) -> range:
    """Return the likely article's node range if ``varying_blocks`` cover under half its text, else an empty range.

    Such a page is treated as a near-duplicate. A page with its own title and sentence is exempt.
    """
    (candidate_scores, titled_nodes), (scores, _) = _score_elements(
        candidates, layout
    ), _score_elements(varying_blocks, layout)
    scores |= {
        node: score
        for node, score in candidate_scores.items()
        if node in titled_nodes or not varying_blocks
    }
    scores |= {
        node: score * TITLE_BONUS
        for node, score in candidate_scores.items()
        if layout.is_marked[node]
    }
    main_node = max(scores, key=lambda node: (scores[node], -node))
    subtree = layout.inside[layout.article[main_node] or main_node]
    varying_in_article, article_blocks = (
        [block for block in blocks if block.node in subtree]
        for blocks in (varying_blocks, candidates)
    )
    has_sentence = any(
        block.is_sentence() and not layout.is_title(block)
        for block in varying_in_article
    )
    is_mostly_constant = 2 * sum(block.chars for block in varying_in_article) < sum(
        block.chars for block in article_blocks
    )
    return (
        subtree
        if is_mostly_constant
        and not (has_sentence and any(map(layout.is_title, varying_blocks)))
        else range(0)
    )


def filter_template_blocks(
    blocks: list[BlockSummary], layout: Layout, slot_stats: Mapping[int, SlotStats]
) -> list[BlockSummary]:
    """Filter out template and menu blocks, using the host's statistics for each of the page's nodes and pools.

    An element whose name suggests boilerplate is kept if its slot holds prose across the host. Constant paragraphs
    are kept if they lie between varying ones of the same node, or in an article with near-duplicates on the host.
    """

    def is_candidate(block: BlockSummary) -> bool:
        stats = slot_stats.get(block.node, EMPTY_SLOT_STATS)
        return (
            layout.is_title(block)
            or not stats.is_menu()
            and (stats.holds_prose() or not layout.is_suspect[block.node])
        )

    def is_constant(block: BlockSummary) -> bool:
        return any(
            slot_stats.get(block.node + offset, EMPTY_SLOT_STATS).is_template(
                block.text
            )
            for offset in (0, len(layout.tags))
        )

    candidates = list(filter(is_candidate, blocks))
    varying_blocks = [block for block in candidates if not is_constant(block)]
    if len(varying_blocks) == len(candidates):
        return varying_blocks
    first_index, last_index = (
        {block.node: block.at for block in ordered}
        for ordered in (reversed(varying_blocks), varying_blocks)
    )
    duplicated_nodes = _find_duplicated_article(candidates, varying_blocks, layout)

    def should_keep(block: BlockSummary) -> bool:
        in_duplicated_article = (
            block.node in duplicated_nodes
            or layout.is_title(block)
            and block.node < duplicated_nodes.start
        )
        return (
            in_duplicated_article
            or block.node in first_index
            and first_index[block.node] <= block.at <= last_index[block.node]
        )

    return list(filter(should_keep, candidates))


def prose_scores(blocks: list[BlockSummary], layout: Layout) -> dict[int, float]:
    """Score each element by the weighted amount of prose it encloses."""
    return _score_elements(blocks, layout)[0]


def _score_elements(
    blocks: list[BlockSummary], layout: Layout
) -> tuple[dict[int, float], set[int]]:
    """Return the ``prose_scores`` and the elements that contain or directly follow a title.

    Records, such as comments, are repeated elements with several blocks each. Their scores do not propagate
    to their ancestors. A repeated element with a single block is treated as a paragraph.
    """
    block_nodes = [block.node for block in blocks]
    scores = Counter()
    titled_nodes = set()
    after_title = False
    for block in blocks:
        ancestors = layout.around[block.node]
        subtree = layout.inside[ancestors[0]]
        if (
            layout.repeats[ancestors[0]]
            and bisect_left(block_nodes, subtree.stop)
            - bisect_left(block_nodes, subtree.start)
            == 1
        ):
            ancestors = ancestors[1:]
        if after_title or layout.is_title(block):
            titled_nodes.add(ancestors[0])
        after_title = layout.is_title(block)
        for weight, node in zip(CREDIT, ancestors):
            scores[node] += weight * (block.chars - block.link_chars)
            if layout.repeats[node]:
                break
    return {
        node: score * (TITLE_BONUS if node in titled_nodes else 1)
        for node, score in scores.items()
    }, titled_nodes


def article(
    page: Page,
    blocks: list[BlockSummary],
    layout: Layout,
    mean_scores: Mapping[int, float],
) -> str:
    """Extract the text of the element with the highest mean prose score on this host, plus the title above it."""

    def rank_node(node: int) -> tuple:
        return mean_scores[node] * (TITLE_BONUS if layout.is_marked[node] else 1), -node

    main_node = max(prose_scores(blocks, layout), key=rank_node, default=0)
    if layout.article[main_node] is not None:
        main_node = layout.article[main_node]
    elif layout.repeats[main_node] and layout.labels[main_node] not in (
        "div",
        "td",
        "tr",
        "table",
    ):
        main_node = layout.parents[main_node]
    title_nodes = [block.node for block in blocks if layout.is_title(block)]
    has_title = any(node in layout.inside[main_node] for node in title_nodes)
    title_node = (
        None
        if has_title
        else max((node for node in title_nodes if node < main_node), default=None)
    )
    article_blocks = (
        block
        for block in blocks
        if block.node == title_node or block.node in layout.inside[main_node]
    )
    return " ".join(page.blocks[block.at].text for block in article_blocks)


def _aggregate_slot_counts(rows: list[list[int]]) -> SlotStats:
    """Aggregate one slot's partial counts into its statistics."""
    text_hashes, pages, chars, link_chars = zip(*rows)
    return SlotStats(sum(pages), sum(chars), sum(link_chars), Counter(text_hashes))


def extract_main_texts(pages: list[Page]) -> list[str]:
    """Induce a wrapper from all of a host's pages and extract each page's article, in a single process."""
    layouts = {
        shape: Layout(shape)
        for shape in sorted({page.shape for page in pages}, key=digest)
    }
    slots = dict(zip(layouts.values(), align_shapes(merged(layouts), layouts)))

    def key_by_node(by_slot: dict, layout: Layout) -> dict:
        return {
            node: by_slot[slot]
            for node, slot in enumerate(slots[layout])
            if slot in by_slot
        }

    summaries = [
        (summarise_blocks(page, layouts[page.shape]), layouts[page.shape])
        for page in pages
    ]
    duplicate_groups = defaultdict(dict)
    counts_by_slot = defaultdict(list)
    scores_by_slot = defaultdict(list)
    for blocks, layout in summaries:
        content_hash, rank = deduplication_key(blocks, layout)
        duplicate_groups[content_hash][rank] = blocks, slots[layout]
    for pages_by_rank in duplicate_groups.values():
        for slot, *partial_counts in emit_slot_counts(
            *pages_by_rank[min(pages_by_rank)]
        ):
            counts_by_slot[slot].append(partial_counts)
    slot_stats = {
        slot: _aggregate_slot_counts(rows) for slot, rows in counts_by_slot.items()
    }

    bodies = [
        (
            filter_template_blocks(blocks, layout, key_by_node(slot_stats, layout)),
            layout,
        )
        for blocks, layout in summaries
    ]
    for body, layout in bodies:
        for node, score in prose_scores(body, layout).items():
            scores_by_slot[slots[layout][node]].append(score)
    mean_scores = {slot: fmean(scores) for slot, scores in scores_by_slot.items()}
    return [
        article(page, body, layout, key_by_node(mean_scores, layout))
        for page, (body, layout) in zip(pages, bodies)
    ]
