"""Main-content extraction from web pages using tag-path ratios.

An article's paragraphs share a tag path from the root, and that path has a lot of text and
punctuation per block, while menus and notices have little (Wu et al., "Web news extraction via path
ratios", 2013). Both ratios are aggregated per path, smoothed so that headings and lists inherit the
ratios of adjacent prose, fused, and compared with a threshold. Pages are processed independently,
so no shuffle is needed.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from math import sqrt

from pyspark.sql import DataFrame

from taskloom.llm.tag_paths import PROSE_TAGS, Block, TagPath, parse_blocks
from taskloom.llm.workers import map_texts

# A path is content if its fused ratio is at least this fraction of the page's maximum.
THRESHOLD = 0.5

# Multipliers for ratios that cross a container boundary, and for paths outside the article root.
_SMOOTHING_DECAY = 0.3
_OUTSIDE_ARTICLE_WEIGHT = 0.2

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")

# Tags, and keywords in class names, ids and roles, that identify page sections.
_BOILERPLATE_TAGS = frozenset({"nav", "aside", "footer", "dialog", "menu"})
_HEADER_NAMES = frozenset({"header", "masthead", "banner"})
_ARTICLE_NAMES = frozenset({"article", "main", "post", "entry", "story", "content"})
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe""".split()
)


def _iter_ancestors(path: TagPath | None) -> Iterator[TagPath]:
    while path:
        yield path
        path = path.parent


def _with_descendants(
    paths: Sequence[TagPath], roots: Iterable[TagPath]
) -> set[TagPath]:
    found = set(roots)
    for path in paths:
        if path.parent in found:
            found.add(path)
    return found


def _with_ancestors(
    paths: Sequence[TagPath], leaves: Iterable[TagPath]
) -> set[TagPath]:
    found = set(leaves)
    for path in reversed(paths[1:]):
        if path in found:
            found.add(path.parent)
    return found


def _find_boilerplate_paths(paths: Sequence[TagPath]) -> set[TagPath]:
    """Return the paths that the markup identifies as boilerplate, including their descendants.

    A `form` tag or a name like `has-sidebar` is ignored on elements that wrap an `h1` or `main`.
    """
    article_roots = (
        p for p in paths if p.tag in _ARTICLE_NAMES or p.names & _ARTICLE_NAMES
    )
    article_paths = _with_descendants(paths, article_roots)
    wrappers = _with_ancestors(
        paths, (path for path in paths if path.tag in ("h1", "main"))
    )

    def is_boilerplate(path: TagPath) -> bool:
        if path.tag in _BOILERPLATE_TAGS:
            return True
        if (
            path.tag == "header" or path.names & _HEADER_NAMES
        ) and path not in article_paths:
            return True
        return (
            bool(path.tag == "form" or path.names & _BOILERPLATE_NAMES)
            and path not in wrappers
        )

    return _with_descendants(paths, filter(is_boilerplate, paths))


def _find_article_root(paths: Sequence[TagPath], blocks: Sequence[Block]) -> TagPath:
    """Return the innermost path containing both the headline and other text.

    Prefers an `article` element, and falls back to `main` and then the document root.
    """
    body_paths = _with_ancestors(
        paths, (block.path for block in blocks if block.path.tag != "h1")
    )
    headlines = [block for block in blocks if block.path.tag == "h1"]
    headline = (
        max(headlines, key=lambda block: len(block.text)).path if headlines else None
    )
    ancestors = [path for path in _iter_ancestors(headline) if path in body_paths]
    articles = [path for path in ancestors if path.tag == "article"]
    main_paths = [path for path in paths if path.tag == "main" and path in body_paths]
    return [*articles, *ancestors, *main_paths, paths[0]][0]


def _ratio(counts: Sequence[int]) -> float:
    """Return the geometric mean of a path's total count and its mean count per block."""
    return sum(counts) / sqrt(len(counts))


def _smooth(
    ratios: dict[TagPath, float], paths: Sequence[TagPath], inner_paths: set[TagPath]
) -> Counter:
    """Propagate ratios through the path tree, first bottom-up and then top-down.

    Ratios propagate without decay between prose elements and out of `inner_paths`, the containers
    below the article root. They decay on entering a container, unless it is a section of the
    article or wraps blocks in an `article` element.
    """
    smoothed = Counter(ratios)
    for path in reversed(paths[1:]):
        skip_decay = path.tag in PROSE_TAGS or path in ratios or path in inner_paths
        propagated = smoothed[path] * (1 if skip_decay else _SMOOTHING_DECAY)
        smoothed[path.parent] = max(smoothed[path.parent], propagated)
    in_article = _with_descendants(
        paths, (p for p in paths[1:] if p.parent.tag == "article")
    )
    for path in paths[1:]:
        is_section = path in inner_paths and path.tag in ("section", "header")
        skip_decay = (
            path.tag in PROSE_TAGS
            or is_section
            or (path in in_article and path not in ratios)
        )
        smoothed[path] = max(
            smoothed[path],
            smoothed[path.parent] * (1 if skip_decay else _SMOOTHING_DECAY),
        )
    return smoothed


def _select_content_blocks(
    paths: Sequence[TagPath], blocks: Sequence[Block], threshold: float
) -> list[Block]:
    article_root = _find_article_root(paths, blocks)
    article_paths = _with_descendants(paths, [article_root])
    outside_weight = 0 if article_root.tag == "article" else _OUTSIDE_ARTICLE_WEIGHT
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)

    text_ratios, punct_ratios = {}, {}
    for path, path_blocks in blocks_by_path.items():
        weight = 1 if path in article_paths else outside_weight
        non_link_chars = [len(block.text) - block.link_chars for block in path_blocks]
        is_link_list = path.tag != "h1" and sum(
            b.link_chars for b in path_blocks
        ) > 3 * sum(non_link_chars)
        if weight and not is_link_list:
            text_ratios[path] = weight * _ratio(non_link_chars)
            punct_ratios[path] = weight * _ratio(
                [len(_PUNCTUATION.findall(b.text)) + 1 for b in path_blocks]
            )

    candidate_paths = list(text_ratios)
    inner_paths = article_paths - {article_root} if article_root.parent else set()
    text_ratios, punct_ratios = _smooth(text_ratios, paths, inner_paths), _smooth(
        punct_ratios, paths, inner_paths
    )
    fused_ratios = {
        path: sqrt(text_ratios[path] * punct_ratios[path]) for path in candidate_paths
    }
    cutoff = threshold * max(fused_ratios.values(), default=0)
    content_paths = {path for path, ratio in fused_ratios.items() if ratio >= cutoff}
    indices = [i for i, block in enumerate(blocks) if block.path in content_paths]
    # Also keep prose between the first and last content blocks, regardless of its container.
    content_paths |= {path for path in candidate_paths if path.tag in PROSE_TAGS}
    return (
        [b for b in blocks[indices[0] : indices[-1] + 1] if b.path in content_paths]
        if indices
        else []
    )


def _extract_text_batch(threshold: float, pages: list[bytes]) -> dict[str, list]:
    texts = []
    for html in pages:
        paths, blocks = parse_blocks(html.decode(errors="replace"))
        boilerplate_paths = _find_boilerplate_paths(paths)
        candidates = [block for block in blocks if block.path not in boilerplate_paths]
        texts.append(
            " ".join(
                block.text
                for block in _select_content_blocks(paths, candidates, threshold)
            )
        )
    return {"text": texts, "n_chars": list(map(len, texts))}


def extract_main_text(
    pages: DataFrame,
    keep: Sequence[str] = ("page_id", "url"),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the `keep` columns, the main `text` of each page's `html`, and its length `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space in document order. The threshold is inclusive.

    Null pages, empty pages and pages without an article yield an empty string. Pages are parsed in
    full regardless of length, nesting depth or malformed markup. Returns one row per input row,
    including duplicates and rows with a null id; empty input gives empty output. Other columns are
    ignored.
    """
    extract_batch = partial(_extract_text_batch, threshold)
    return map_texts(
        pages.select(*keep, "html"), extract_batch, "text string, n_chars long", "html"
    )
