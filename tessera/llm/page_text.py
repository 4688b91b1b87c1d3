"""The main text of web pages, by a linear-chain conditional random field.

A page is read into its leaf blocks: stretches of text between block-level tags,
each with the elements around it. A two-state chain labels every block as main text
or as surroundings. Its features are the tags, classes, ids and roles of the
block's ancestors, the nearest telling one among them, and coarse traits of the
text. The best labelling of a whole page is found by Viterbi decoding.

The weights are trained on labelled pages, which are put together from marked parts:
articles with and without telling elements around them, and menus, adverts, notices,
comments and the like, between and inside them. No feature looks at words, so the
parts hold filler text and every run trains the same model.

Pages are read in one pass. What an element passes on to its blocks is worked out once,
when it opens, so deep and broken pages take time in proportion to their length.
"""

from __future__ import annotations

import html as references
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.storage import small_arrow_batches
from tessera.tables import read_table

LABELLED_PAGES = 900
TRAINING_STEPS = 200
PENALTY = 0.0001          # on the squares of weights

_TAG = re.compile(r"<(/?)([a-z][^\s/>]*)", re.IGNORECASE)
_REST = re.compile(r"""(?:[^>"']++|"[^"]*"|'[^']*')*+>""")  # of a tag; '>' may stand inside quotes
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements whose content is not text of the page, up to their closing tag or the page's end.
SKIPPED = {name: re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE) for name in ("script", "style", "template", "svg")}
# Elements that begin a new block of text.
BLOCKS = frozenset("""address article aside blockquote body button caption dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html iframe label legend li main menu nav noscript ol
optgroup option p pre section select summary table tbody td textarea tfoot th thead title tr ul""".split())
VOID = frozenset({"hr"})
# An open element that a new one of the same kind ends, and what shields it.
REPEATED = {"li": ("ul", "ol", "menu"), "td": ("table",), "th": ("table",), "tr": ("table",), "dt": ("dl",), "dd": ("dl",),
            "option": ("select",)}
# Elements that say by themselves what they hold.
TELLING = frozenset("article aside footer form head header main nav".split())


@lru_cache(maxsize=50_000)
def _element_features(tag: str, names: str) -> tuple[frozenset[str], frozenset[str]]:
    """What an element says about all text inside it, and about text that it is the nearest telling element of.

    Names are compared by their parts and by how these begin, so that names not met before can still tell."""
    parts = set(re.findall(r"[a-z]{2,}", names))
    parts |= {f"{part[:4]}-" for part in parts}
    nearest = {f"nearest {part}" for part in parts} | ({f"nearest {tag}"} if tag in TELLING or parts else set())
    return frozenset({f"in {tag}"} | {f"named {part}" for part in parts}), frozenset(nearest)


class Element:
    """An open element with the features that it passes on to its blocks."""

    __slots__ = ("tag", "inside", "nearest", "weight")

    def __init__(self, tag: str, names: str, parent: Element | None, known: dict[str, float] | None):
        inside, nearest = _element_features(tag, names)
        if known is not None:  # only features with a weight are passed on, which bounds their number
            inside, nearest = inside & known.keys(), nearest & known.keys()
        self.tag, self.weight = tag, None
        held = parent.inside if parent else frozenset()
        self.inside = held if inside <= held else held | inside
        self.nearest = nearest or (parent.nearest if parent else frozenset())

    def features(self) -> list[str]:
        return ["always", f"own {self.tag}", *self.inside, *self.nearest]


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, and the innermost element around it."""

    text: str
    element: Element
    linked: int  # characters inside links


class _OpenElements:
    """The elements open at some place of a page, with the places of each kind."""

    def __init__(self, known: dict[str, float] | None):
        self.known, self.page = known, Element("page", "", None, known)
        self.stack: list[Element] = []
        self.places: dict[str, list[int]] = defaultdict(list)

    @property
    def innermost(self) -> Element:
        return self.stack[-1] if self.stack else self.page

    def open(self, tag: str, names: str) -> None:
        self.places[tag].append(len(self.stack))
        self.stack.append(Element(tag, names, self.innermost, self.known))

    def close(self, tag: str, shields: tuple[str, ...] = ()) -> None:
        """End the innermost element of a kind and all inside it, unless a shield stands in between."""
        if not self.places[tag]:
            return
        at = self.places[tag][-1]
        if any(self.places[shield] and self.places[shield][-1] > at for shield in shields):
            return
        while len(self.stack) > at:
            self.places[self.stack.pop().tag].pop()


def page_blocks(page: str, known: dict[str, float] | None = None) -> list[Block]:
    """The non-empty leaf blocks of a page in page order; markup errors never fail.

    With ``known``, blocks carry only the features that have a weight there."""
    found: list[Block] = []
    elements, parts = _OpenElements(known), []
    linked, in_link, quotes = 0, False, True
    at, last = 0, page.rfind(">")  # no tag ends after the last '>'

    def finish():
        nonlocal linked, in_link
        text = " ".join(references.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, elements.innermost, linked))
        parts.clear()
        linked, in_link = 0, False

    while 0 <= (begin := page.find("<", at)) < last:
        if begin > at:
            parts.append(page[at:begin])
            linked += in_link * (begin - at)
        if page.startswith("<!--", begin):
            end = page.find("-->", begin + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        tag = _TAG.match(page, begin)
        if tag is None:
            if page[begin + 1] in "!?/":
                at = page.index(">", begin) + 1
            else:  # a plain '<'
                parts.append("<")
                at = begin + 1
            continue
        # Quotes that never close are found once; from then on a tag ends at the next '>'.
        rest = _REST.match(page, tag.end()) if quotes else None
        quotes = rest is not None
        at = rest.end() if rest else page.index(">", tag.end()) + 1
        end, name = bool(tag[1]), tag[2].lower()
        if name in SKIPPED and not end:
            closing = SKIPPED[name].search(page, at)
            at = closing.end() if closing else len(page)
        elif name == "a":
            in_link = not end
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            finish()
            if end:
                elements.close(name)
            elif name not in VOID:
                elements.close("p", ("table", "button"))
                if name in REPEATED:
                    elements.close(name, REPEATED[name])
                names = " ".join(a or b or c for a, b, c in _NAMED.findall(page, tag.end(), at))
                elements.open(name, names.lower())
    parts.append(page[at:])
    finish()
    return found


def _text_features(block: Block) -> list[str]:
    features = [f"length {min(len(block.text).bit_length(), 10) // 2}"]
    if 2 * block.linked > len(block.text):
        features.append("mostly links")
    if "\u00a9" in block.text[:40] or block.text[0] == "\u00ae":
        features.append("copyright")
    return features


@dataclass
class BlockChain:
    """Feature weights for main text, and weights of neighbouring label pairs."""

    weights: dict[str, float]
    pairs: np.ndarray  # [label before, label]; 1 is main text

    def score(self, block: Block) -> float:
        """How much more a block by itself looks like main text than like surroundings."""
        element = block.element
        if element.weight is None:
            element.weight = sum(self.weights.get(f, 0.0) for f in element.features())
        return element.weight + sum(self.weights.get(f, 0.0) for f in _text_features(block))

    def labels(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks together."""
        (aa, ab), (ba, bb) = self.pairs.tolist()
        other, main, back = 0.0, 0.0, []
        for at, block in enumerate(blocks):
            if at:
                back.append((other + aa < main + ba, other + ab < main + bb))
                other, main = max(other + aa, main + ba), max(other + ab, main + bb)
            main += self.score(block)
        if not blocks:
            return []
        found = [int(main > other)]
        for step in reversed(back):
            found.append(int(step[found[-1]]))
        return found[::-1]

    def main_text(self, page: str) -> str:
        """The blocks labelled as main text, joined by spaces; empty if there are none."""
        blocks = page_blocks(page, self.weights)
        return " ".join(block.text for block, label in zip(blocks, self.labels(blocks)) if label)


# Frames around main text, which stands at {p}. In a frame, {s} is a sentence of main text.
MAIN_FRAMES = (
    "{p}", "{p}", "<h1>{s}</h1>{p}", "<div>{p}</div>", "<div><h1>{s}</h1><div>{p}</div></div>", "<section><h2>{s}</h2>{p}</section>",
    "<table><tr><td>{p}</td></tr></table>", "<article>{p}</article>", "<article><h1>{s}</h1>{p}</article>", "<main><h1>{s}</h1>{p}</main>",
    "<main><article>{p}</article></main>", "<article><header><h1>{s}</h1></header>{p}</article>", "<div class='content'><h1>{s}</h1>{p}</div>",
    "<div id='main-content'>{p}</div>", "<div class='post'><h2>{s}</h2>{p}</div>", "<div class='article-body'>{p}</div>",
    "<section class='entry-content'>{p}</section>", "<div role='main'>{p}</div>", "<div class='story text'><h1>{s}</h1>{p}</div>")
MAIN_PIECES = ("<p>{s}</p>", "<p>{s}</p>", "<p>{s}</p>", "<p>{s}", "<h2>{s}</h2>", "<h3>{s}</h3>", "<blockquote>{s}</blockquote>", "<ul><li>{s}</li><li>{s}</li></ul>",
               "<table><tr><td>{s}</td><td>{s}</td></tr></table>", "<pre>{s}</pre>", "<figure><figcaption>{s}</figcaption></figure>",
               "<div>{s}</div>", "<div><p>{s}</p></div>", "<p>{s}<br>{s}</p>", "<ol><li><p>{s}</p></li></ol>", "<dl><dt>{s}</dt><dd>{s}</dd></dl>")
# Surroundings: elements that hold them by their kind, and words that name them.
OTHER_ELEMENTS = ("nav", "aside", "footer", "form", "header")
OTHER_NAMES = """ad ads adsense advert advertisement advertising banner sponsored sponsor promo promotion promoted notice notices alert
warning message cookie cookies consent gdpr privacy disclaimer sidebar side-bar widget widgets comment comments commentlist comment-list
responses response replies reply respond discussion disqus feedback reviews related recommended recommendations read-next more-stories
share sharing social follow newsletter subscribe subscription signup login register search menu menubar nav navbar navigation
breadcrumb breadcrumbs pagination pager footer site-footer copyright legal header site-header masthead topbar toolbar popup modal
overlay dialog complementary contentinfo tags categories author-bio""".split()
OTHER_PIECES = ("<p>{s}</p>", "<p>{s}</p><p>{s}</p>", "{s}", "<h3>{s}</h3><p>{s}</p>", "<ul><li><a href='#'>{w}</a></li><li><a href='#'>{w}</a></li></ul>",
                "<a href='#'>{w}</a> <a href='#'>{w}</a>", "<div>{s}</div>", "<ol><li><p>{s}</p></li><li><div>{s}</div></li></ol>", "<h2>{w}</h2><div><p>{s}</p></div>",
                "&copy; {w} {s}", "<label>{w}</label><button>{w}</button>")
OTHER_PARTS = ("<select><option>{w}<option>{w}</select>", "<noscript>{s}</noscript>", "<button>{w}</button>", "<iframe>{s}</iframe>")
PLAIN_NAMES = "wrapper wrap container page row col column inner outer box block grid layout left right first last clear section body".split()
# Filler words; the first letter of a block says what it is.
MAIN_WORD, OTHER_WORD = "main", "other"


def labelled_pages(count: int = LABELLED_PAGES, seed: int = 7) -> Iterator[tuple[list[Block], list[int]]]:
    """Pages put together from the parts above, as blocks with their labels."""
    pick = random.Random(seed)

    def filled(part: str, word: str) -> str:
        size = lambda kind: 1 if kind == "w" else pick.choice((1, 2, 5, 12, 40, 120))
        return re.sub(r"\{([sw])\}", lambda slot: " ".join([word] * size(slot[1])), part)

    def plain(part: str) -> str:
        """The part, perhaps inside elements whose names say nothing."""
        while pick.random() < 0.3:
            name = pick.choice([*PLAIN_NAMES, "".join(pick.choices("bcdfgklmnprstvz", k=6))])
            part = f"<div class='{name}'>{part}</div>"
        return part

    def other() -> str:
        if pick.random() < 0.1:
            return filled(pick.choice(OTHER_PARTS), OTHER_WORD)
        inside = plain("".join(filled(pick.choice(OTHER_PIECES), OTHER_WORD) for _ in range(pick.randint(1, 3))))
        if pick.random() < 0.35:
            tag = pick.choice(OTHER_ELEMENTS)
            return f"<{tag}>{inside}</{tag}>"
        tag, kind = pick.choice(("div", "div", "div", "section", "ul")), pick.choice(("class", "class", "id", "role"))
        name = " ".join(pick.sample(OTHER_NAMES, pick.choice((1, 1, 2))))
        return f"<{tag} {kind}='{name}'>{inside}</{tag}>"

    for _ in range(count):
        pieces = [plain(filled(pick.choice(MAIN_PIECES), MAIN_WORD)) for _ in range(pick.randint(1, 9))]
        for _ in range(pick.choice((0, 0, 1, 2, 3))):  # adverts, notices and comments also stand inside the main text
            pieces.insert(pick.randint(0, len(pieces)), other())
        main = plain(filled(pick.choice(MAIN_FRAMES), MAIN_WORD).replace("{p}", "".join(pieces)))
        around = [other() for _ in range(pick.randint(0, 6))]
        around.insert(pick.randint(0, len(around)), main)
        page = f"<html><head><title>{OTHER_WORD}</title></head><body>{plain(''.join(around))}</body></html>"
        blocks = page_blocks(page)
        yield blocks, [int(block.text.startswith(MAIN_WORD)) for block in blocks]


def fit_block_chain() -> BlockChain:
    """Train on the labelled pages, by gradient ascent on their likelihood."""
    pages = list(labelled_pages())
    names: dict[str, int] = {}
    longest = max(len(blocks) for blocks, _ in pages)
    rows, columns = [], []
    truth, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for page, (blocks, labels) in enumerate(pages):
        truth[page, :len(labels)], real[page, :len(labels)] = labels, True
        for at, block in enumerate(blocks):
            for name in block.element.features() + _text_features(block):
                rows.append(page * longest + at)
                columns.append(names.setdefault(name, len(names)))
    rows, columns = np.array(rows), np.array(columns)
    weights, pairs = np.zeros(len(names)), np.zeros((2, 2))
    speed = [np.zeros_like(weights), np.zeros_like(pairs)]
    both = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:, :-1][both], truth[:, 1:][both]), 1)
    for _ in range(TRAINING_STEPS):
        score = np.zeros((len(pages), longest, 2))
        score[..., 1] = np.bincount(rows, weights[columns], len(pages) * longest).reshape(len(pages), longest)
        ahead, behind = score.copy(), np.zeros_like(score)
        for at in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, at - 1, :, None] + pairs, axis=1)
            ahead[:, at] = np.where(real[:, at, None], step + score[:, at], ahead[:, at - 1])
        for at in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(pairs + (score[:, at + 1] + behind[:, at + 1])[:, None, :], axis=2)
            behind[:, at] = np.where(real[:, at + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None]
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total) * real
        joint = np.exp(ahead[:, :-1, :, None] + pairs + (score[:, 1:] + behind[:, 1:])[:, :, None, :]
                       - total[:, :, None, None]) * both[..., None, None]
        slopes = (np.bincount(columns, ((truth - chance) * real).reshape(-1)[rows], len(names)) / len(pages)
                  - PENALTY * weights, (seen - joint.sum(axis=(0, 1))) / len(pages) - PENALTY * pairs)
        for values, slope, past in zip((weights, pairs), slopes, speed):
            past *= 0.9
            past += 0.1 * slope ** 2
            values += 0.1 * slope / np.sqrt(past + 1e-8)
    return BlockChain(dict(zip(names, weights.tolist())), pairs)


def with_main_text(pages: DataFrame, chain: BlockChain, html: str = "html") -> DataFrame:
    """``pages`` with the column ``text``, the main text of each; a column of that name is replaced.

    Null and empty pages, and pages without main text, give an empty text.
    """
    small_arrow_batches(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(chain)

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array([shared.value.main_text(page) for page in sources.to_pylist()], pa.string())

    return pages.withColumn("text", extract(F.coalesce(html, F.lit(""))))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages, fit_block_chain()).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
