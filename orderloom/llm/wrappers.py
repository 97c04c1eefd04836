"""Wrapper induction and article extraction for pages from the same host.

Each page's DOM tree is first folded, so that a run of paragraphs or list items becomes one repeating slot. The folded
trees are incrementally aligned with the wrapper by simple tree matching (Yang, 1991), and each wrapper slot records
the texts aligned with it. The region with the most variable prose is the article; adverts and comments also vary,
but lie outside it.

Template detection uses the outlines of all the host's pages, regardless of which are aligned together. A block is
template if nearly all articles with the same layout have it at the same path. Near-duplicates count as one article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product, zip_longest
from zlib import crc32

import numpy as np
from xxhash import xxh3_64_intdigest

from orderloom.llm.dom import HEADING_TAGS, PROSE_TAGS, TEXT_TAG, Node, parse_page

# Tags, and words in class names and ids, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies share "
    "sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_BODY_TEXT_TAGS = PROSE_TAGS | {TEXT_TAG}

# Up to this many unnamed sibling containers are distinguished by position. Larger groups are treated as a list.
_MAX_PLACED_SIBLINGS = 8
# A parent with more child groups than this is folded by tag only, which bounds the cost of matching it.
_MAX_SLOTS = 64
# A block is recurring if this many articles of a layout have it at the same path, and is template if they also make
# up this share of the layout's articles.
RECURRING_ARTICLES, TEMPLATE_SHARE = 3, 0.9
# An article's votes are split among its duplicates. Integers keep the sum independent of aggregation order.
ARTICLE_VOTES = 2**30
_RECURRING_WEIGHT = 0.01
# Near-duplicates share a MinHash band of their word bigrams: a short band if the headlines match, otherwise a long one.
_BANDS, _SHORT_BAND, _LONG_BAND = 8, 2, 6
_PERMUTATIONS = np.array(
    [xxh3_64_intdigest(b"", row) | 1 for row in range(_BANDS * _LONG_BAND)], np.uint64
)[:, None]
_PAIRS_PER_BATCH = 4_096
_MAX_LINK_DENSITY = 0.5
# Sibling regions that reach this share of the highest score belong to the same article.
_PEER_SHARE = 0.6
_HEADLINE_BONUS = 3


@dataclass(eq=False)
class Slot:
    """A wrapper node with text counts over distinct pages: `fillings` per full block sequence, `blocks` per block."""

    label: tuple[str, str]
    children: list[Slot] = field(default_factory=list)
    fillings: Counter = field(default_factory=Counter)
    blocks: Counter = field(default_factory=Counter)
    characters: int = 0
    linked_characters: int = 0
    prose: float = 0

    @property
    def is_links(self) -> bool:
        return self.linked_characters > _MAX_LINK_DENSITY * self.characters


@dataclass(eq=False)
class Part:
    """A node of a folded page: a group of equivalent sibling `nodes` and the `slot` they are aligned with."""

    label: tuple[str, str]
    nodes: list[Node]
    children: list[Part]
    # Hash of the labels from the root to this part, stable across wrappers.
    path: int
    slot: Slot | None = None

    @property
    def tag(self) -> str:
        return self.label[0]

    def find(self, tag: str) -> Iterator[Part]:
        """Yield the outermost parts with the given tag, at or below this one."""
        if self.tag == tag:
            yield self
        else:
            for child in self.children:
                yield from child.find(tag)


@dataclass(frozen=True)
class Outline:
    """A hashed page summary: its `layouts`, its `blocks` with their paths, and its article fingerprints (`marks`).

    `places` holds each leaf's position hash within the layout, and `sizes` its unlinked character count.
    """

    layouts: list[int]
    blocks: list[int]
    marks: list[int]
    places: list[int]
    sizes: list[int]


@dataclass(frozen=True)
class Repeats:
    """The blocks of a page's outline that recur across its host, and the subset classified as template.

    If only a subset of the host's pages is aligned, `sizes` maps each leaf position to its mean size over all pages.
    """

    recurring: frozenset[int] = frozenset()
    template: frozenset[int] = frozenset()
    sizes: Mapping[int, float] = field(default_factory=dict)


def _contains_tag(node: Node, tags: tuple[str, ...]) -> bool:
    return node.tag in tags or any(
        _contains_tag(child, tags) for child in node.children
    )


def _is_boilerplate(node: Node, in_article: bool) -> bool:
    if node.tag in _BOILERPLATE_TAGS or node.tag == "header" and not in_article:
        return True
    has_boilerplate_name = any(
        word.lower() in _BOILERPLATE_WORDS
        for word in _NAME_WORD_PATTERN.findall(node.names)
    )
    # A form or a "with-sidebar" container may wrap the whole page.
    return (has_boilerplate_name or node.tag == "form") and not _contains_tag(
        node, ("main", "h1")
    )


def _label(node: Node) -> tuple[str, str]:
    """Return the tag and the first class name or id, keeping only its letters since digits are page-specific."""
    return node.tag, (
        "".join(_NAME_WORD_PATTERN.findall(node.names.split()[0])) if node.names else ""
    )


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def fold(
    nodes: list[Node],
    label: tuple[str, str] = ("body", ""),
    in_article: bool = False,
    parent_path: int = 0,
) -> Part:
    """Recursively merge sibling `nodes` into one part, dropping boilerplate. `parent_path` is the parent's path hash."""
    path = _hash(" ".join(label), parent_path)
    in_article = in_article or label[0] in ("article", "main")
    groups = defaultdict(list)
    for node in nodes:
        children = [
            (_label(child), child)
            for child in node.children
            if not _is_boilerplate(child, in_article)
        ]
        label_counts = Counter(child_label for child_label, _ in children)
        positions = Counter()
        for child_label, child in children:
            is_repeatable = (
                child.tag in _BODY_TEXT_TAGS
                or child_label[1]
                or label_counts[child_label] > _MAX_PLACED_SIBLINGS
            )
            positions[child_label] += not is_repeatable
            groups[child_label, positions[child_label]].append(child)
    if len(groups) > _MAX_SLOTS:
        label_groups, groups = groups, defaultdict(list)
        for ((tag, _), _), members in label_groups.items():
            groups[(tag, ""), 0] += members
    return Part(
        label,
        nodes,
        [
            fold(members, child_label, in_article, path)
            for (child_label, _), members in groups.items()
        ],
        path,
    )


def simple_tree_matching(part: Part, slot: Slot) -> tuple[int, list[tuple[Part, Slot]]]:
    """Return the score and pairs of the best order-preserving, top-down matching of two trees with equal root labels.

    Each matched pair scores one point. Text already seen in the slot scores an extra point, which keeps unnamed
    containers aligned when a page adds or omits one.
    """
    if part.tag == TEXT_TAG:
        return 1 + (part.nodes[0].text in slot.blocks), [(part, slot)]
    labels = {child.label for child in part.children}
    candidates = [candidate for candidate in slot.children if candidate.label in labels]
    # Fill the DP table row by row: entry `j` is the best matching of the children so far with the first `j` candidates.
    row = [(1, [(part, slot)])] * (len(candidates) + 1)
    for child in part.children:
        prev_row, row = row, row[:1]
        for j, candidate in enumerate(candidates):
            best = row[-1] if row[-1][0] > prev_row[j + 1][0] else prev_row[j + 1]
            if child.label == candidate.label:
                score, pairs = simple_tree_matching(child, candidate)
                if prev_row[j][0] + score > best[0]:
                    best = prev_row[j][0] + score, prev_row[j][1] + pairs
            row.append(best)
    return row[-1]


def _add_missing_slots(part: Part) -> None:
    """Insert a new slot for each unmatched descendant of `part`, after its previous sibling's slot."""
    insert_index = 0
    for child in part.children:
        if child.slot is None:
            child.slot = Slot(child.label)
            part.slot.children.insert(insert_index, child.slot)
        insert_index = part.slot.children.index(child.slot, insert_index) + 1
        _add_missing_slots(child)


def _leaf_texts(leaf: Part) -> tuple[str, ...]:
    return tuple(node.text for node in leaf.nodes)


def _count_unlinked_characters(region: Part) -> int:
    return sum(
        len(node.text) - node.linked_characters
        for leaf in region.find(TEXT_TAG)
        for node in leaf.nodes
    )


def _iter_paths_to_tag(part: Part, tag: str) -> Iterator[list[Part]]:
    """Yield the path from `part` to each outermost part with the given tag."""
    if part.tag == tag:
        yield [part]
    else:
        yield from (
            [part, *path]
            for child in part.children
            for path in _iter_paths_to_tag(child, tag)
        )


def _find_headline_path(page: Part) -> list[Part]:
    """Return the path to the page's headline, falling back to an `article` or `main` landmark, then the root."""

    def score_path(path: list[Part]) -> tuple[int, int]:
        return len(
            {"main", "article"} & {part.tag for part in path}
        ), _count_unlinked_characters(path[-1])

    candidates = (
        max(_iter_paths_to_tag(page, tag), key=score_path, default=None)
        for tag in ("h1", "article", "main")
    )
    return next(filter(None, candidates), [page])


def _article_container_depth(headline_path: list[Part]) -> int:
    """Return the index of the article container in `headline_path`.

    The container is the `article` element if present, otherwise the deepest part that is mostly non-headline text.
    """
    tags = [part.tag for part in headline_path]
    if "article" in tags:
        return tags.index("article")
    headline_length = (
        _count_unlinked_characters(headline_path[-1]) if tags[-1] == "h1" else 0
    )
    return max(
        (
            depth
            for depth, part in enumerate(headline_path)
            if _count_unlinked_characters(part) > 3 * headline_length
        ),
        default=0,
    )


def _layout_hashes(page: Part) -> tuple[int, int]:
    """Return the page's coarse and fine layout hashes.

    The coarse hash is the headline's path, which is unaffected by optional containers. The fine hash also covers the
    containers around the article, to distinguish templates that put the headline at the same path.
    """
    headline_path = _find_headline_path(page)
    ancestors = headline_path[: max(_article_container_depth(headline_path), 1)]
    container_labels = [
        [
            _label(child)
            for child in part.nodes[0].children
            if child.tag not in _BODY_TEXT_TAGS
        ]
        for part in ancestors
    ]
    return headline_path[-1].path, _hash(repr(container_labels), headline_path[-1].path)


def _iter_leaf_positions(part: Part, position: int) -> Iterator[tuple[Part, int]]:
    """Yield each leaf under `part` with its position hash, given the `position` of `part`.

    Unlike a path, a position distinguishes unnamed siblings.
    """
    if part.tag == TEXT_TAG:
        yield part, position
    path_counts = Counter()
    for child in part.children:
        path_counts[child.path] += 1
        yield from _iter_leaf_positions(
            child, _hash(f"{child.path} {path_counts[child.path]}", position)
        )


def _article_fingerprints(page: Part) -> list[int]:
    """Return the article's MinHash band hashes. Near-duplicates very likely share one, and other articles none."""

    def get_text(region: Part) -> str:
        return " ".join(
            node.text for leaf in region.find(TEXT_TAG) for node in leaf.nodes
        )

    headline_path = _find_headline_path(page)
    headline_hash = (
        _hash(get_text(headline_path[-1])) if headline_path[-1].tag == "h1" else 0
    )
    word_hashes = np.array(
        [
            0,
            *map(
                crc32,
                get_text(headline_path[_article_container_depth(headline_path)])
                .encode(errors="replace")
                .split(),
            ),
            0,
        ],
        np.uint64,
    )
    bigrams = word_hashes[:-1] << np.uint64(32) | word_hashes[1:]
    batches = (
        bigrams[start : start + _PAIRS_PER_BATCH]
        for start in range(0, len(bigrams), _PAIRS_PER_BATCH)
    )
    bands = np.min(
        [(_PERMUTATIONS * batch).min(axis=1) for batch in batches], axis=0
    ).reshape(_BANDS, _LONG_BAND)
    seeded_bands = [(band[:_SHORT_BAND], headline_hash) for band in bands] + [
        (band, 0) for band in bands
    ]
    return [xxh3_64_intdigest(band.tobytes(), seed) >> 1 for band, seed in seeded_bands]


def outline(page: Part) -> Outline:
    """Summarise a page for host-level aggregation, independently of all other pages."""
    coarse_layout, fine_layout = _layout_hashes(page)
    leaf_positions = dict(_iter_leaf_positions(page, fine_layout))
    blocks = sorted(
        {_hash(node.text, leaf.path) for leaf in leaf_positions for node in leaf.nodes}
    )
    return Outline(
        [coarse_layout, fine_layout],
        blocks,
        _article_fingerprints(page),
        [*leaf_positions.values()],
        [*map(_count_unlinked_characters, leaf_positions)],
    )


def _typical_prose_length(leaf: Part, position: int, repeats: Repeats) -> float:
    """Return a leaf's typical unlinked character count, discounted by its share of recurring text on this page."""
    length = _count_unlinked_characters(leaf)
    recurring_nodes = [
        node for node in leaf.nodes if _hash(node.text, leaf.path) in repeats.recurring
    ]
    discount = (1 - _RECURRING_WEIGHT) * sum(
        len(node.text) - node.linked_characters for node in recurring_nodes
    )
    return (
        repeats.sizes.get(position, length) * (1 - discount / length) if length else 0
    )


def find_repeats(outlines: Sequence[Outline]) -> list[Repeats]:
    """Find each page's recurring and template blocks, given the outlines of all pages on a host."""
    fingerprint_counts = Counter(
        fingerprint for page in outlines for fingerprint in page.marks
    )
    layout_votes, block_votes = Counter(), Counter()
    for page in outlines:
        page_votes = -(
            -ARTICLE_VOTES
            // max(fingerprint_counts[fingerprint] for fingerprint in page.marks)
        )
        layout_votes.update(dict.fromkeys(page.layouts, page_votes))
        block_votes.update(
            dict.fromkeys(product(page.layouts, page.blocks), page_votes)
        )
    repeats = []
    for page in outlines:
        recurring = [
            key
            for key in product(page.layouts, page.blocks)
            if block_votes[key] >= RECURRING_ARTICLES * ARTICLE_VOTES
        ]
        template = (
            block
            for layout, block in recurring
            if block_votes[layout, block] >= TEMPLATE_SHARE * layout_votes[layout]
        )
        repeats.append(
            Repeats(frozenset(block for _, block in recurring), frozenset(template))
        )
    return repeats


def induce_wrapper(pages: Sequence[Part], repeats: Sequence[Repeats] = ()) -> Slot:
    """Build a wrapper by aligning all pages, setting each part's `slot` in place.

    Duplicate pages count once, and recurring blocks are heavily down-weighted.
    """
    wrapper, seen = Slot(("body", "")), set()
    for page, page_repeats in zip_longest(pages, repeats, fillvalue=Repeats()):
        for part, slot in simple_tree_matching(page, wrapper)[1]:
            part.slot = slot
        _add_missing_slots(page)
        leaf_positions = dict(_iter_leaf_positions(page, _layout_hashes(page)[1]))
        if (content := tuple(map(_leaf_texts, leaf_positions))) not in seen:
            seen.add(content)
            for leaf, texts in zip(leaf_positions, content):
                leaf.slot.fillings[texts] += 1
                leaf.slot.blocks.update(set(texts))
                leaf.slot.characters += sum(map(len, texts))
                leaf.slot.linked_characters += sum(
                    node.linked_characters for node in leaf.nodes
                )
                leaf.slot.prose += _typical_prose_length(
                    leaf, leaf_positions[leaf], page_repeats
                )
    return wrapper


def _content_weight(part: Part) -> float:
    """Return the region's typical prose length on this host, weighted by how much its text varies across pages."""
    if part.tag == TEXT_TAG:
        slot = part.slot
        num_pages = part.slot.fillings.total()
        distinct_ratio = (len(slot.fillings) - 0.99) / (num_pages - 0.99)
        return (
            0
            if slot.is_links or not num_pages
            else distinct_ratio * slot.prose / num_pages
        )
    return sum(map(_content_weight, part.children))


def _article_score(region: Part) -> float:
    """Score a region as an article candidate. Repeated regions, such as comments and teasers, use their mean weight."""
    has_headline = any(map(_content_weight, region.find("h1")))
    return _content_weight(region) * (
        _HEADLINE_BONUS if has_headline else 1 / len(region.nodes)
    )


def _iter_article_parts(region: Part) -> Iterator[Part]:
    """Yield the parts of `region` that make up the article by descending into the highest-scoring subtrees."""
    total_weight = _content_weight(region)
    for landmark_tag in ("main", "article"):
        landmark = max(
            (
                candidate
                for child in region.children
                for candidate in child.find(landmark_tag)
            ),
            key=_article_score,
            default=None,
        )
        if (
            landmark
            and region.tag != "article"
            and (
                _article_score(landmark) >= total_weight / 4 or any(landmark.find("h1"))
            )
        ):
            yield from _iter_article_parts(landmark)
            if not any(landmark.find("h1")):
                yield from filter(_content_weight, region.find("h1"))
            return

    prose = [child for child in region.children if child.tag in _BODY_TEXT_TAGS]
    containers = [
        child for child in region.children if child.tag not in _BODY_TEXT_TAGS
    ]
    if region.tag == "article" or sum(map(_content_weight, prose)) >= total_weight / 2:
        yield region
        return
    max_score = max(map(_article_score, containers))
    selected = [
        container
        for container in containers
        if _article_score(container) >= _PEER_SHARE * max_score
    ]
    article_parts = [
        part for container in selected for part in _iter_article_parts(container)
    ]
    yield from article_parts
    if not any(any(part.find("h1")) for part in article_parts):
        # The headline and any adjacent lead paragraph may be outside the article body's container.
        yield from (
            prose
            if any(part.tag in HEADING_TAGS and _content_weight(part) for part in prose)
            else ()
        )
        yield from (
            title
            for container in containers
            if container not in selected
            for title in container.find("h1")
            if _content_weight(title)
        )


def _get_content_blocks(
    leaf: Part, template: frozenset[int], is_essential: bool
) -> list[Node]:
    """Return a leaf's non-template blocks. The article body or headline is kept even if near-duplicates repeat it."""
    content_nodes = [
        node for node in leaf.nodes if _hash(node.text, leaf.path) not in template
    ]
    if is_essential:
        return content_nodes or leaf.nodes
    return [] if leaf.slot.is_links else content_nodes


def _is_mostly_template(leaves: list[Part], template: frozenset[int]) -> bool:
    sizes = [
        (len(node.text), _hash(node.text, leaf.path) in template)
        for leaf in leaves
        for node in leaf.nodes
    ]
    return sum(size if is_template else -size for size, is_template in sizes) > 0


def extract_articles(
    documents: Sequence[str], repeats: Sequence[Repeats] | None = None
) -> list[list[str]]:
    """Extract each page's article blocks in document order, given the HTML of pages that may share a template.

    If `documents` is a subset of the host's pages, `repeats` supplies per-page results computed over the whole host.
    """
    pages = [fold([parse_page(html)]) for html in documents]
    if repeats is None:
        repeats = find_repeats([outline(page) for page in pages])
    induce_wrapper(pages, repeats)
    articles = []
    for page, page_repeats in zip(pages, repeats):
        parts = list(_iter_article_parts(page))
        leaves = [leaf for part in parts for leaf in part.find(TEXT_TAG)]
        title_leaves = [
            leaf
            for part in parts
            for title in part.find("h1")
            for leaf in title.find(TEXT_TAG)
        ]
        essential_leaves = [
            max(title_leaves, key=_content_weight, default=None),
            max(filter(_content_weight, leaves), key=_content_weight, default=None),
        ]
        # If the headline and most of the text look like template, the layout's pages are all revisions of this article.
        is_revision = _is_mostly_template(
            title_leaves, page_repeats.template
        ) and _is_mostly_template(leaves, page_repeats.template)
        template = frozenset() if is_revision else page_repeats.template
        blocks = {
            node.order: node.text
            for leaf in leaves
            for node in _get_content_blocks(leaf, template, leaf in essential_leaves)
        }
        articles.append([blocks[order] for order in sorted(blocks)])
    return articles
