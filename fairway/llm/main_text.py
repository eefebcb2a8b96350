"""Extract a web page's main text with a tree-structured conditional random field (CRF) over its DOM.

Every block element and text run has one of three states: boilerplate, content, or frame (a container that holds
content alongside other nodes). Unary potentials score a node's states from its features, and pairwise potentials link
them to its parent's state. Sum-product belief propagation passes context up and down the tree, so a paragraph's score
reflects an enclosing comment section, and a generic container's score reflects the article inside it. The text runs
that are likely to be content form the extracted text.
"""

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    concat,
    get,
    length,
    lit,
    pandas_udf,
    regexp_count,
    replace,
    substring_index,
    transform,
    when,
    xxhash64,
)

BOILERPLATE, FRAME, CONTENT = range(3)

# Training label, "content" or "boilerplate". Descendants inherit it, and all other nodes default to boilerplate.
LABEL_ATTRIBUTE = "data-label"

# HTML tags grouped by their role in text flow. Any other tag is treated as a block element.
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID_INLINE_TAGS = {"img", "wbr"}
VOID_TAGS = set("area base col embed hr input link meta param source track".split())
IGNORED_TAGS = set(
    "button canvas iframe noscript object option script select style svg template textarea title".split()
)
PARAGRAPH_TAGS = set("#text blockquote h1 h2 h3 h4 h5 h6 p pre".split())
FORM_CONTROL_TAGS = set("button input select textarea".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
    "body": "head",
}

# Keywords in tags, classes, ids and roles that indicate boilerplate (hint "furniture") or content (hint "substance").
BOILERPLATE_KEYWORDS = """
    ad ads adsbygoogle adslot advert alert aside banner bottom breadcrumb comment complementary consent contentinfo
    cookie copyright dialog disclaimer discussion disqus feedback foot footer form gdpr header legal login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popular popup promo rail recommended related replies
    reply respond responses search share side sidebar signup skip social sponsor subscribe tags teaser toolbar topbar
    trending widget
""".split()
CONTENT_KEYWORDS = "article content entry main post story text".split()
KEYWORD_HINTS = dict.fromkeys(BOILERPLATE_KEYWORDS, "furniture") | dict.fromkeys(
    CONTENT_KEYWORDS, "substance"
)
# These stems also match as prefixes of longer words, as in "commentlist".
BOILERPLATE_STEMS = (
    "advert|breadcrumb|comment|cookie|footer|promo|sidebar|sponsor|widget"
)
NAME_PART_PATTERN = re.compile(f"(?i:{BOILERPLATE_STEMS})|[A-Z]?[a-z]+|[A-Z]+")
# Only ad and notice keywords give an inline element its own node. An inline "comment" class marks a code comment.
AD_NOTICE_KEYWORDS = "ad ads adsbygoogle adslot advert banner consent cookie gdpr newsletter notice popup promo sponsor".split()
# A section id or caption may name a topic, such as "related-work" or "discussion". It indicates boilerplate only if
# it is a single word from NON_TOPIC_KEYWORDS, or several words that are all in KEYWORD_HINTS or LAYOUT_WORDS.
NON_TOPIC_KEYWORDS = set(
    "ad ads adsbygoogle adslot advert aside breadcrumb comment disqus footer header nav navbar".split()
)
NON_TOPIC_KEYWORDS |= set(
    "cookie login newsletter notice pagination promo replies respond sidebar signup subscribe".split()
)
LAYOUT_WORDS = """
    a area articles bar block box buttons container inner leave left links list our page panel posts reader right
    section site stories this thread top us user wrap wrapper
""".split()
NAME_WORD_PATTERN = re.compile(
    f"(?i:({BOILERPLATE_STEMS})(?:s|ed|isements?)?)|([A-Z]?[a-z]+|[A-Z]+)"
)
SECTION_TAGS = set("h1 h2 h3 h4 h5 h6 section".split())
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
MAX_CAPTION_CHARS = 25

PAGES_PER_BATCH = 500
# Training uses mini-batches, with a learning rate that decays to zero so that the weights converge.
PAGES_PER_STEP, TRAINING_STEPS = 100, 500
LEARNING_RATE, PENALTY = 0.2, 0.5


class TreeModel(NamedTuple):
    """CRF weights: ``unary`` by feature and state, ``pairwise`` by node type (element or text) and state pair."""

    features: dict[str, int]
    unary: np.ndarray
    pairwise: np.ndarray


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model for this run and return each page's main text and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    model = train_tree_model(build_training_pages(pages))
    n_chars = length("text").cast("long")
    return extract_main_text(pages, model).select(
        "page_id", "url", "text", n_chars.alias("n_chars")
    )


def extract_main_text(
    pages: DataFrame, model: TreeModel, min_marginal: float = 0.5
) -> DataFrame:
    """Add ``blocks`` (each text run in ``html`` with its ``marginal`` probability of being content) and ``text``.

    ``text`` joins the blocks with a marginal of at least ``min_marginal`` in document order, separated by one space.
    Character references are decoded and whitespace within a block is collapsed. Scripts, styles, form controls and
    hidden elements contribute no text. An inline ad or notice is a separate block; adjacent blocks with no whitespace
    between them share a ``stretch`` id and are joined without a space.

    A null or empty page yields no blocks and the text ''. Malformed markup is repaired, and pages are parsed in full
    regardless of length or depth. Each row's result depends only on its ``html``, including duplicate rows and rows
    with null ids. Empty input returns no rows. Existing ``blocks`` and ``text`` columns are overwritten; all other
    columns pass through.
    """

    @pandas_udf("text array<string>, marginal array<double>, stretch array<int>")
    def score_blocks(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for htmls in batches:
            for start in range(0, len(htmls), PAGES_PER_BATCH):
                trees = [
                    parse_tree(html)
                    for html in htmls.iloc[start : start + PAGES_PER_BATCH]
                ]
                forest = Forest(
                    [describe_nodes(tree) for tree in trees], model.features
                )
                marginals = iter(
                    forest.pair_marginals(model)[:, :, CONTENT].sum(axis=1).tolist()
                )
                runs = [
                    [
                        (run.text, p, run.stretch)
                        for run, p in zip(tree, marginals)
                        if run.text
                    ]
                    for tree in trees
                ]
                columns = [list(zip(*page)) or ([], [], []) for page in runs]
                yield pd.DataFrame(columns, columns=["text", "marginal", "stretch"])

    def concat_blocks(blocks: Column) -> Column:
        def add_separator(block: Column, idx: Column) -> Column:
            return concat(
                when(block.stretch != get(blocks, idx - 1).stretch, " ").otherwise(""),
                block.text,
            )

        return array_join(transform(blocks, add_separator), "")

    main_blocks = F.filter("blocks", lambda block: block.marginal >= min_marginal)
    return (
        pages.withColumn("blocks", score_blocks("html"))
        .withColumn(
            "blocks", arrays_zip("blocks.text", "blocks.marginal", "blocks.stretch")
        )
        .withColumn("text", transform(array(main_blocks), concat_blocks)[0])
    )


def build_training_pages(
    pages: DataFrame, n_sampled: int = 100, n_synthetic: int = 1_100
) -> DataFrame:
    """Build labelled training pages, in an ``html`` column, for an unlabelled corpus.

    Pages whose only ``<article>`` contains nothing but prose are labelled automatically, and up to ``n_sampled`` are
    sampled deterministically. They do not represent pages with poorer markup, so ``n_synthetic`` generated pages with
    varied layouts are added.
    """
    article_html = substring_index(
        substring_index("html", "<article", -1), "</article>", 1
    )
    sampled = (
        pages.where(regexp_count("html", lit("</?article[ >]")) == 2)
        .where(
            article_html.contains("<p")
            & ~article_html.rlike(
                "<(aside|div|footer|form|header|nav|section|ul)[ >]| class="
            )
        )
        .orderBy(xxhash64("html"))
        .limit(n_sampled)
        .select(
            replace(
                "html", lit("<article"), lit(f'<article {LABEL_ATTRIBUTE}="content"')
            ).alias("html")
        )
    )
    compose_udf = pandas_udf(lambda seeds: seeds.map(compose_page), "string")
    return sampled.unionByName(
        pages.sparkSession.range(n_synthetic, numPartitions=4).select(
            compose_udf("id").alias("html")
        )
    )


def train_tree_model(labelled_pages: DataFrame, max_pages: int = 2_000) -> TreeModel:
    """Fit the CRF by L2-regularised maximum likelihood on a deterministic sample of at most ``max_pages`` pages."""

    @pandas_udf("parents array<int>, features array<array<string>>, states array<int>")
    def extract_features(htmls: pd.Series) -> pd.DataFrame:
        rows = [
            (*describe_nodes(tree), [node.state for node in tree])
            for tree in map(parse_tree, htmls)
        ]
        return pd.DataFrame(rows, columns=["parents", "features", "states"])

    sample = (
        labelled_pages.select("html")
        .dropna()
        .orderBy(xxhash64("html"))
        .limit(max_pages)
    )
    trees = (
        sample.select(extract_features("html").alias("tree"))
        .select("tree.*")
        .toArrow()
        .to_pydict()
    )
    if not trees["states"]:
        raise ValueError("There is no labelled page to learn from")
    feature_names = sorted(
        {name for tree in trees["features"] for node in tree for name in node}
    )
    feature_index = {name: idx for idx, name in enumerate(feature_names, start=1)}

    batches = []
    n_batches = math.ceil(len(trees["states"]) / PAGES_PER_STEP)
    for offset in range(n_batches):
        parents, features, labels = (
            trees[name][offset::n_batches] for name in ("parents", "features", "states")
        )
        forest, states = Forest(
            list(zip(parents, features)), feature_index
        ), np.concatenate(labels)
        observed = np.zeros((len(states), 3, 3))
        observed[
            np.arange(len(states)),
            np.where(forest.parents < 0, FRAME, states[forest.parents]),
            states,
        ] = 1
        batches.append((forest, observed))

    # The gradient is observed minus expected counts. RMSProp scales it per weight by its recent magnitude.
    model = TreeModel(
        feature_index, np.zeros((len(feature_index) + 1, 3)), np.zeros((2, 3, 3))
    )
    mean_squares = [np.ones_like(model.unary), np.ones_like(model.pairwise)]
    for learning_rate, (forest, observed) in zip(
        np.linspace(LEARNING_RATE, 0, TRAINING_STEPS), cycle(batches)
    ):
        residuals = observed - forest.pair_marginals(model)
        state_residuals = np.repeat(
            residuals.sum(axis=1).T, forest.features.shape[1], axis=1
        )
        gradients = [
            np.column_stack(
                [
                    np.bincount(forest.features.ravel(), row, len(model.unary))
                    for row in state_residuals
                ]
            ),
            np.stack(
                [
                    residuals[forest.is_text == node_type].sum(axis=0)
                    for node_type in (0, 1)
                ]
            ),
        ]
        for weights, gradient, mean_square in zip(
            [model.unary, model.pairwise], gradients, mean_squares
        ):
            gradient -= PENALTY / n_batches * weights
            mean_square += 0.05 * (gradient**2 - mean_square)
            weights += learning_rate * gradient / np.sqrt(mean_square + 1e-4)
    return model


class Forest:
    """A batch of page trees stored as flat arrays, so message passing is vectorised across trees at each depth."""

    def __init__(
        self,
        trees: list[tuple[list[int], list[list[str]]]],
        feature_index: dict[str, int],
    ):
        parents, depths = [], []
        for tree_parents, _ in trees:
            root = len(parents)
            for parent in tree_parents:
                parents.append(root + parent if parent >= 0 else -1)
                depths.append(depths[root + parent] + 1 if parent >= 0 else 0)
        nodes = [node for _, tree_features in trees for node in tree_features]
        self.parents = np.array(parents)
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        self.features = np.array(
            [[feature_index.get(name, 0) for name in node] for node in nodes]
        )
        self.is_text = np.array([node[0] == "tag #text" for node in nodes], int)

    def pair_marginals(self, model: TreeModel) -> np.ndarray:
        """Return each node's joint marginals over (parent state, own state). A root's parent state is ``FRAME``."""
        # Upward pass: accumulate child messages into each node's belief, then marginalise it to message the parent.
        beliefs = model.unary[self.features].sum(axis=1)
        pair_probs = np.empty((len(beliefs), 3, 3))
        for level in reversed(self.levels):
            scores = model.pairwise[self.is_text[level]] + beliefs[level, None, :]
            max_scores = scores.max(axis=2, keepdims=True)
            exp_scores = np.exp(scores - max_scores)
            totals = exp_scores.sum(axis=2, keepdims=True)
            pair_probs[level] = exp_scores / totals
            if level is not self.levels[0]:
                np.add.at(
                    beliefs, self.parents[level], (np.log(totals) + max_scores)[:, :, 0]
                )
        # Downward pass: multiply P(state | parent state) by the parent's marginal, which reflects the whole tree.
        pair_probs[self.levels[0]] *= np.eye(3)[FRAME][:, None]
        for level in self.levels[1:]:
            pair_probs[level] *= pair_probs[self.parents[level]].sum(axis=1)[:, :, None]
        return pair_probs


@dataclass(slots=True)
class Node:
    """An element or a text run. Counts are aggregated over the node's subtree."""

    parent: int
    tag: str
    names: str = ""
    state: int = BOILERPLATE
    unseen: bool = False
    text: str = ""
    pieces: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    controls: int = 0
    id: str = ""
    block_tag: str = ""
    stretch: int = 0


class TreeBuilder(HTMLParser):
    """Collects a page's nodes in document order, so a parent always comes before its children."""

    def __init__(self):
        super().__init__()
        self.nodes, self.open = [Node(-1, "#page")], [0]
        # Per tag, one counter per open node: how many same-tag inline elements without a node are open inside it.
        self.namesakes = defaultdict(list)
        self.run = None
        self.in_link = False
        self.stretch = 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
            return
        attr_map = {name: value or "" for name, value in attrs}
        hidden = (
            tag in IGNORED_TAGS
            or "hidden" in attr_map
            or bool(
                "style" in attr_map and HIDDEN_STYLE_PATTERN.search(attr_map["style"])
            )
        )
        if tag in INLINE_TAGS:
            self.in_link |= tag == "a"
            if tag in VOID_INLINE_TAGS:
                return
            if not (
                hidden
                or _is_ad_or_notice(attr_map.get("class", ""))
                or _is_ad_or_notice(attr_map.get("id", ""), is_id=True)
            ):
                if self.namesakes[tag]:
                    self.namesakes[tag][-1] += 1
                return
        elif tag not in IGNORED_TAGS and tag not in VOID_TAGS:
            tags_to_close = ["p", *IMPLIED_END_TAGS.get(tag, "").split()]
            while self.nodes[self.open[-1]].block_tag in tags_to_close:
                self.handle_endtag(self.nodes[self.open[-1]].block_tag)

        parent = self.nodes[self.open[-1]]
        names = " ".join(
            attr_map[name] for name in ("class", "role", "itemprop") if name in attr_map
        )
        state = {"content": CONTENT, "boilerplate": BOILERPLATE}.get(
            attr_map.get(LABEL_ATTRIBUTE), parent.state
        )
        node = Node(
            self.open[-1],
            tag,
            names,
            state,
            parent.unseen or hidden,
            controls=tag in FORM_CONTROL_TAGS,
        )
        node.id, node.block_tag = attr_map.get("id", ""), (
            parent.block_tag if tag in INLINE_TAGS else tag
        )
        self.nodes.append(node)
        self._cross_edge(node)
        if tag not in VOID_TAGS:
            self.open.append(len(self.nodes) - 1)
            self.namesakes[tag].append(0)

    def handle_endtag(self, tag):
        self.in_link &= tag in INLINE_TAGS and tag != "a"
        if self.namesakes[tag] and self.namesakes[tag][-1]:
            self.namesakes[tag][-1] -= 1
            return
        while self.namesakes[tag]:
            closed = self.nodes[self.open.pop()]
            self.namesakes[closed.tag].pop()
            self._cross_edge(closed)
            if closed.tag == tag:
                break

    def handle_data(self, data):
        parent = self.nodes[self.open[-1]]
        if parent.unseen:
            return
        if self.run is None:
            self.stretch += data[:1].isspace()
            if not data.strip():
                return
            self.run = Node(
                self.open[-1], "#text", state=parent.state, stretch=self.stretch
            )
            self.nodes.append(self.run)
        self.run.pieces.append(data)
        self.run.link_chars += len(data.strip()) if self.in_link else 0

    def _cross_edge(self, node: Node):
        """End the text run at a visible element's start or end tag. Only inline tags let runs join without a space."""
        if not node.unseen:
            self.stretch += node.tag not in INLINE_TAGS or (
                self.run is not None and self.run.pieces[-1][-1:].isspace()
            )
            self.run = None


def _is_ad_or_notice(name: str, is_id: bool = False) -> bool:
    """Return whether an inline element's class or id marks an ad or notice, ignoring likely heading anchor ids."""
    has_keyword = bool(name) and any(
        word in AD_NOTICE_KEYWORDS for word in _tokenize_name(name)
    )
    return has_keyword and not (is_id and _get_title_hint(name) == "topic")


def parse_tree(html: str | None) -> list[Node]:
    """Parse a page into nodes with their text, subtree counts and label-derived states."""
    builder = TreeBuilder()
    # HTMLParser rejects marked sections (comments to browsers) and character references with thousands of digits.
    html = (html or "").replace("<![", "<!-[")
    builder.feed(re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    # Flush the remaining input unless it is an unterminated tag or comment.
    if not re.match("<[a-zA-Z/!?]", builder.rawdata):
        builder.close()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        if node.pieces:
            node.text = " ".join("".join(node.pieces).split())
            node.chars = len(node.text)
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += min(node.link_chars, node.chars)
        parent.controls += node.controls
        if parent.state == BOILERPLATE and node.state != BOILERPLATE:
            parent.state = FRAME
    return nodes


def _get_name_hint(name: str) -> str | None:
    """Return the keyword hint for a name or caption. Boilerplate takes precedence, as in "sponsored-content"."""
    return min(
        (
            KEYWORD_HINTS[word]
            for word in map(str.lower, NAME_PART_PATTERN.findall(name))
            if word in KEYWORD_HINTS
        ),
        default=None,
    )


def _tokenize_name(name: str) -> list[str]:
    return [(stem or word).lower() for stem, word in NAME_WORD_PATTERN.findall(name)]


def _get_title_hint(title: str) -> str | None:
    """Return the keyword hint for a title, or "topic" if its boilerplate keywords may just name a section's topic."""
    if (hint := _get_name_hint(title)) != "furniture":
        return hint
    words = _tokenize_name(title)
    is_boilerplate = (
        words[0] in NON_TOPIC_KEYWORDS
        if len(words) == 1
        else set(words) <= {*KEYWORD_HINTS, *LAYOUT_WORDS}
    )
    return "furniture" if is_boilerplate else "topic"


def describe_nodes(nodes: list[Node]) -> tuple[list[int], list[list[str]]]:
    """Return each node's parent and features: markup, links, length, position and captions, but no body wording."""
    hints = []
    hint_scores = []
    prose_chars = [0] * len(nodes)
    sibling_counts = Counter()

    def get_caption(idx: int) -> str:
        """Return a container's leading text, such as "Comments", whether bare or inside a heading."""
        return (
            nodes[idx + 1].text or nodes[idx + 2].text
            if nodes[idx].chars and not nodes[idx].text
            else ""
        )

    for idx, node in enumerate(nodes):
        id_hint = _get_name_hint(node.id) if node.id else None
        if id_hint == "furniture" and (
            node.tag in SECTION_TAGS
            or _tokenize_name(node.id) == _tokenize_name(get_caption(idx))
        ):
            id_hint = _get_title_hint(node.id)
        hint = " ".join(
            sorted(
                {
                    KEYWORD_HINTS.get(node.tag),
                    id_hint,
                    *map(_get_name_hint, node.names.split()),
                }
                - {None}
            )
        )
        hints.append(hint)
        score_delta = -2 if "furniture" in hint else int(hint == "substance")
        hint_scores.append(
            max(-8, min(hint_scores[node.parent] + score_delta, 1))
            if node.parent >= 0
            else 0
        )
        if node.tag in PARAGRAPH_TAGS and nodes[node.parent].tag not in PARAGRAPH_TAGS:
            prose_chars[node.parent] += max(node.chars - node.link_chars, 0)
        sibling_counts[node.parent, node.tag, node.names] += 1

    def walk_to_root(idx: int) -> Iterator[int]:
        while idx >= 0:
            yield idx
            idx = nodes[idx].parent

    # Find two reference nodes: the most likely headline, and the core (the element with the most direct prose).
    headings = [
        idx
        for idx, node in enumerate(nodes)
        if node.tag == "h1" and node.chars > node.link_chars
    ]
    headline = max(
        (idx for idx in headings if hint_scores[idx] > -2),
        key=hint_scores.__getitem__,
        default=-1,
    )
    headline_path = set(walk_to_root(headline))
    core = max(
        range(len(nodes)),
        key=lambda idx: prose_chars[idx]
        * 3.0 ** (hint_scores[idx] + 2 * (idx in headline_path)),
    )
    core_path = set(walk_to_root(core))
    # The core may be only one section of the article, in which case the other sections are its siblings.
    core_tag = nodes[core].tag
    core_is_section = core_tag == "section" or (
        core_tag not in ("article", "main") and core not in headline_path
    )

    positions, in_boilerplate, features = [], [], []
    for idx, node in enumerate(nodes):
        if idx in core_path:
            position = (
                "core"
                if idx == core
                else (
                    "whole"
                    if core_is_section and idx == nodes[core].parent
                    else "around"
                )
            )
        elif positions[node.parent] in ("core", "inside"):
            position = "inside"
        elif core_is_section and node.parent == nodes[core].parent:
            position = (
                "twin"
                if (node.tag, node.names) == (core_tag, nodes[core].names)
                else "beside"
            )
        else:
            position = "before" if idx < core else "after"
        positions.append(position)
        on_reference_path = idx in core_path or idx in headline_path
        in_boilerplate.append(
            not on_reference_path
            and ("furniture" in hints[idx] or in_boilerplate[node.parent])
        )
        size_bucket = node.chars.bit_length() // 2
        link_density_bucket = min(4 * node.link_chars // (node.chars + 1), 3)
        headline_relation = (
            "none"
            if headline < 0
            else (
                "holds"
                if idx in headline_path
                else "below" if idx > headline else "above"
            )
        )
        role = (
            "run" if node.text else "paragraph" if node.tag in PARAGRAPH_TAGS else "box"
        )
        in_core = position in ("core", "inside")
        caption = get_caption(idx) if role == "box" else ""
        caption_hint = (
            _get_title_hint(caption) if 0 < len(caption) <= MAX_CAPTION_CHARS else None
        )
        caption_hint = "copyright" if caption.startswith("©") else caption_hint
        features.append(
            [
                f"tag {node.tag}",
                f"tag {node.tag} {in_core}",
                f"hint {hints[idx]}",
                f"hint {hints[idx]} {position}",
                f"place {position} {role}",
                f"place {position} {headline_relation}",
                f"caption {caption_hint}",
                f"standing {max(hint_scores[idx], -2)} {in_core}",
                f"furniture {in_boilerplate[idx]}",
                f"links {link_density_bucket} {role}",
                f"size {min(size_bucket, 6)} {role}",
                f"share {int(4 * math.sqrt(node.chars / (nodes[0].chars + 1)))} {role}",
                f"headline {headline_relation} {role} {in_core}",
                f"repeats {min(sibling_counts[node.parent, node.tag, node.names], 3)} {role} {node.controls > 0}",
            ]
        )
    return [node.parent for node in nodes], features


def compose_page(seed: int) -> str:
    """Generate a labelled synthetic page of filler text, sampling from common article and boilerplate layouts."""
    rng = random.Random(seed)
    style = rng.choice(["semantic", "named", "bare"])

    def make_text(max_words: int) -> str:
        return "lorem " * round(max_words ** rng.triangular(0, 1, 0.8))

    def repeat(factory, min_count: int, max_count: int) -> str:
        return "".join(factory() for _ in range(rng.randint(min_count, max_count)))

    def maybe(html: str, probability: float = 0.5) -> str:
        return html if rng.random() < probability else ""

    def wrap(
        inner: str,
        tag: str = "div",
        class_names: list[str] = BOILERPLATE_KEYWORDS,
        label: str = "boilerplate",
    ) -> str:
        tag = (
            tag
            if style == "semantic" or (style == "named" and tag in ("ol", "p"))
            else "div"
        )
        use_keyword = style != "bare" and (
            tag not in KEYWORD_HINTS or rng.random() < 0.3
        )
        name = (
            rng.choice(class_names)
            if use_keyword
            else maybe(f"x{rng.randrange(99)}", 0.5)
        )
        return f'<{tag} class="{name}" {LABEL_ATTRIBUTE}="{label}">{inner}</{tag}>'

    def make_caption() -> str:
        return maybe(
            f"<h3>{rng.choice([make_text(3), rng.choice(BOILERPLATE_KEYWORDS)])}</h3>"
        )

    def make_links() -> str:
        template = rng.choice(
            [
                "<li><a>{}</a></li>",
                "<li><a>{}</a></li>",
                "<a>{}</a> | ",
                "<p><a>{}</a></p>",
            ]
        )
        items = repeat(lambda: template.format(make_text(8)), 2, 5)
        return f"<ul>{items}</ul>" if "<li>" in template else items

    def make_paragraph() -> str:
        return f"<p>{make_text(250)}{maybe(f'<a>{make_text(5)}</a>', 0.2)}{maybe(make_inline_ad() + maybe(make_text(60)), 0.06)}</p>"

    def make_inline_ad() -> str:
        tag = rng.choice(["span", "span", "ins", "small", "a", "em", "b"])
        return f'<{tag} class="{rng.choice(AD_NOTICE_KEYWORDS)}" {LABEL_ATTRIBUTE}="boilerplate">{make_text(40)}</{tag}>'

    def make_section(inner: str, label: str = "") -> str:
        topic = (
            f"{rng.choice(BOILERPLATE_KEYWORDS)} lorem"
            if rng.random() < 0.5 or label
            else make_text(8)
        )
        name = topic.replace(" ", "-")
        tag = rng.choice(["section", "section", "section", "div"])
        heading = (
            f"<h2>{topic}</h2>"
            if tag == "div"
            else maybe(f"<h2>{rng.choice([topic, make_text(8)])}</h2>", 0.8)
        )
        return (
            f'<{tag} id="{name}" {LABEL_ATTRIBUTE}="{label}">{heading}{inner}</{tag}>'
        )

    def make_form() -> str:
        return f'<form {LABEL_ATTRIBUTE}="boilerplate">{maybe(make_paragraph())}<label>{make_text(6)}</label><input></form>'

    def make_comment() -> str:
        inner = maybe(f"<div><b>{make_text(3)}</b></div>") + repeat(
            make_paragraph, 1, 2
        )
        return wrap(inner, rng.choice(["div", "article"]), ["comment", "item", "text"])

    def make_comment_section() -> str:
        thread = repeat(rng.choice([make_comment, make_comment, make_paragraph]), 1, 5)
        comment_list = wrap(repeat(lambda: f"<li>{make_paragraph()}</li>", 1, 3), "ol")
        return rng.choices(
            [
                wrap(make_caption() + thread + maybe(make_form(), 0.3), "section"),
                comment_list,
            ],
            [4, 1],
        )[0]

    def make_notice(probability: float = 0.4, tag: str = "div") -> str:
        inner = rng.choice(
            [maybe("© ", 0.5 * (tag == "footer")) + make_text(120), make_paragraph()]
        )
        inner += rng.choice(["", "", "<button></button>", make_links()])
        return maybe(wrap(inner, tag), probability)

    def make_body_block() -> str:
        variants = [
            f"<h{(level := rng.randint(2, 4))} id='{maybe(rng.choice(BOILERPLATE_KEYWORDS))}-x'>{make_text(10)}</h{level}>",
            f"<{(list_tag := rng.choice(['ul', 'ol']))}>{repeat(lambda: f'<li>{make_text(30)}</li>', 2, 4)}</{list_tag}>",
            f"<blockquote>{rng.choice([make_paragraph(), make_text(60)])}</blockquote>",
            f"<pre>{make_text(60)}</pre>",
            f"<div>{make_text(250)}</div>",
            f"<p><a>{make_text(8)}</a></p>",
            make_section(repeat(make_paragraph, 1, 3)),
            rng.choice([make_section(make_links(), "boilerplate"), make_inline_ad()]),
            f"<figure><figcaption>{make_text(20)}</figcaption></figure>",
            f"<table>{repeat(lambda: f'<tr><th>{make_text(3)}</th><td>{make_text(9)}</td></tr>', 1, 2)}</table>",
            (
                make_form()
                if style == "bare"
                else wrap(
                    rng.choice([make_text(90), make_paragraph()]),
                    rng.choice(["div", "aside"]),
                )
            ),
            make_paragraph() if style == "bare" else wrap(make_text(90), "p"),
            wrap(make_caption() + make_links(), rng.choice(["nav", "footer", "div"])),
        ]
        return rng.choice(variants) if rng.random() < 0.35 else make_paragraph()

    title = (
        f"<h1>{make_text(14)}</h1>"
        if rng.random() < 0.85
        else maybe(f"<h2>{make_text(14)}</h2>")
    )
    body = rng.choices(
        [
            make_paragraph() + repeat(make_body_block, 0, 9),
            wrap(
                make_paragraph() + repeat(make_body_block, 0, 9),
                "div",
                CONTENT_KEYWORDS,
                "content",
            ),
            repeat(
                lambda: make_section(make_paragraph() + repeat(make_body_block, 0, 2)),
                2,
                4,
            ),
            repeat(
                lambda: f"<div>{make_paragraph()}{repeat(make_body_block, 0, 2)}</div>",
                1,
                3,
            ),
            repeat(lambda: f"<div>{make_text(250)}</div>", 1, 8),
            repeat(lambda: f"{make_text(250)}<br>", 1, 8),
        ],
        [6, 2, 1, 1, 1, 1],
    )[0]
    title = rng.choice(
        [title, title, wrap(title, "header", ["entry-header", "title"], "content")]
    )
    inner_comments = maybe(make_comment_section(), 0 if style == "bare" else 0.15)
    article_tag = rng.choice(["article", "article", "main"])
    article_classes = [*CONTENT_KEYWORDS, "post has-comments"]
    # Some articles contain more boilerplate than content.
    extra_boilerplate = repeat(
        lambda: rng.choice(
            [make_form(), make_notice(1, rng.choice(["div", "aside", "footer"]))]
        ),
        2,
        5,
    )
    boilerplate = (
        maybe(extra_boilerplate, 0 if style == "bare" else 0.15) + inner_comments
    )
    article = wrap(title + body + boilerplate, article_tag, article_classes, "content")

    wrapper_classes = [*CONTENT_KEYWORDS, "wrapper", "container", "page", "has-sidebar"]
    sidebar = wrap(
        make_caption() + maybe(make_links(), 0.7) + repeat(make_paragraph, 0, 2),
        "aside",
    )
    columns = [
        article + maybe(wrap(make_links()), 0.3) + maybe(make_comment_section()),
        maybe(sidebar),
    ]
    columns[0] = rng.choice([columns[0], wrap(columns[0], "main", wrapper_classes, "")])
    rng.shuffle(columns)
    columns_html = "".join(columns)
    table = "<table><tr>{}</tr></table>".format(
        "".join(f"<td>{column}</td>" for column in columns)
    )
    middle = rng.choices(
        [columns_html, wrap(columns_html, "div", wrapper_classes, ""), table], [5, 4, 1]
    )[0]

    brand = rng.choice(
        ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<a>{}</a>", "<div>{}</div>", "<p>{}</p>"]
    )
    masthead = maybe(
        wrap(brand.format(make_text(5)) + maybe(make_links()), "header"), 0.7
    ) + maybe(wrap(make_links(), "nav"), 0.8)
    top = make_notice() + masthead + make_notice()
    bottom = maybe(make_form(), 0.2) + make_notice() + make_notice(0.9, "footer")
    page = top + middle + bottom
    page = rng.choices(
        [page, wrap(page, "div", wrapper_classes, ""), f"<form>{page}</form>", article],
        [11, 7, 1, 1],
    )[0]
    unwrapped = (
        title + body
        if style == "bare"
        else rng.choice([title + body, top + title + body + bottom])
    )
    page = rng.choices(
        [f"<body>{page}", f'<body {LABEL_ATTRIBUTE}="content">{unwrapped}'], [9, 1]
    )[0]
    return f"<html><head><title>{make_text(9)}</title></head>{page}</body></html>"
