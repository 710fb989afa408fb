"""Main text of web pages, chosen by boosted trees over the nodes of the page.

Every block element is scored from its subtree (text, links, tags,
punctuation), its attribute words, its depth, its siblings and what encloses
it. The page is then decoded from the root down: dropping a node drops all
below it, and a subtree is only dropped where its scores outweigh the cost of a
change, so no ancestor contradicts a descendant.

The trees learn from page layouts rendered by ``layouts``: the usual regions
of a page under varied tags, class names, nesting and amounts of text.
"""

from __future__ import annotations

import html
import math
import random
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from murmur.llm.boosting import Trees, fit_trees
from murmur.llm.textcodes import blocks

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])(?:[^>\"'/]|/(?!>)|\"[^\"]*\"|'[^']*')*+/>"
    r"|<(script|style|noscript|template|svg|title|iframe|object|textarea)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>|(?P<text>[^<]+|<)", re.S | re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HELD = frozenset("ul ol dl table select".split())  # implied ends don't reach beyond these
TAGS = ("article main", "nav menu", "aside", "header", "footer", "form fieldset select button dialog", "h1 h2 h3 h4 h5 h6",
        "p pre blockquote figcaption td dd", "ul ol dl li", "section div")
WORDS = ("article body content entry main post story text", "ad ads advert advertisement banner promo sponsor sponsored",
         "breadcrumb breadcrumbs links menu nav navbar navigation tabs", "comment comments discussion disqus replies reply respond",
         "footer copyright legal credits", "header masthead topbar logo", "aside related recommended share sharing sidebar social widget",
         "alert consent cookie cookies gdpr modal newsletter notice overlay popup subscribe", "form login search signup")
TAG_CLASS = {tag: k for k, line in enumerate(TAGS) for tag in line.split()}
WORD_CLASS = {word: k for k, line in enumerate(WORDS) for word in line.split()}
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
LETTERS = re.compile("[a-z]+")


class Page(NamedTuple):
    parents: list[int]
    features: list[list[float]]
    texts: list[tuple[int, int, str]]  # node, block, decoded text
    kept: list[bool]  # the mark of training layouts


def read_page(source: str) -> Page:
    """Block elements of a page in order, their features, and its texts."""
    tags, parents, marks, words = ["#"], [-1], [True], [0]
    own, linked, stops, starts = [0], [0], [0], [0]
    stack: list[tuple[str, int]] = [("#", 0)]
    texts, block, seen, links = [], 0, 0, 0

    def leave(depth: int) -> None:
        nonlocal links
        links -= sum(tag == "a" for tag, _ in stack[depth:])
        del stack[depth:]

    for found in MARKUP.finditer(source):
        text, tag = found["text"], found["tag"]
        node = stack[-1][1]
        if text:
            text = html.unescape(text)
            size = len(text.strip())
            texts.append((node, block, text))
            own[node] += size
            linked[node] += size * (links > 0)
            stops[node] += sum(map(text.count, ".,;:!?"))
            seen += size
        elif tag:
            tag = tag.lower()
            inline = tag in INLINE
            block += not inline
            if tag == "br":
                texts.append((node, block, " "))
            if found["close"]:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == tag:
                        leave(depth)
                        break
                    if inline and stack[depth][0] not in INLINE:
                        break
                continue
            if not inline:
                ends = CLOSES.get(tag, ()) if tag in CLOSES else {"p"}
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] in ends or stack[depth][0] == "p":
                        leave(depth)
                        if stack[depth - 1][0] not in ends:
                            break
                    elif stack[depth][0] in HELD or stack[depth][0] not in INLINE and "p" in ends:
                        break
                node = stack[-1][1]
                parents.append(node)
                tags.append(tag)
                attributes = " ".join("".join(x) for x in ATTRIBUTE.findall(found["attributes"])).lower()
                words.append(sum({1 << WORD_CLASS[w] for w in LETTERS.findall(attributes) if w in WORD_CLASS}))
                marks.append("data-kept" in found["attributes"])
                starts.append(seen)
                for column in (own, linked, stops):
                    column.append(0)
                node = len(tags) - 1
            if tag not in VOID:
                stack.append((tag, node))
                links += tag == "a"
    return Page(parents, describe(tags, parents, words, own, linked, stops, starts, seen), texts, marks)


def describe(tags, parents, words, own, linked, stops, starts, seen) -> list[list[float]]:
    n = len(tags)
    whole, links, marks, below, place, count = list(own), list(linked), list(stops), [1] * n, [0] * n, [0] * n
    for k in range(n - 1, 0, -1):
        up = parents[k]
        whole[up] += whole[k]
        links[up] += links[k]
        marks[up] += marks[k]
        below[up] += below[k]
    depth, above, outer = [0] * n, [0] * n, [0] * n
    for k in range(1, n):
        up = parents[k]
        place[k] = count[up]
        count[up] += 1
        depth[k] = depth[up] + 1
        above[k] = above[up] | words[up]
        kind = TAG_CLASS.get(tags[up], -1)
        outer[k] = outer[up] | (1 << kind if kind >= 0 else 0)
    log, rows = math.log1p, []
    for k in range(n):
        kind, up = TAG_CLASS.get(tags[k], -1), max(parents[k], 0)
        rows.append([
            depth[k], log(whole[k]), links[k] / (whole[k] + 1), log(below[k]), log(whole[k] / below[k]), marks[k] / (whole[k] + 1),
            log(own[k]), log(count[up]), place[k] / (count[up] or 1), whole[k] / (whole[up] + 1), starts[k] / (seen + 1), whole[k] / (seen + 1),
            *[kind == i for i in range(len(TAGS))], *[words[k] >> i & 1 for i in range(len(WORDS))],
            *[outer[k] >> i & 1 for i in range(7)], *[above[k] >> i & 1 for i in range(len(WORDS))]])
    return rows


def layouts(count: int, seed: int) -> list[str]:
    """Made-up pages for training; elements that hold main text carry ``data-kept``."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeiounrstlmd", k=rng.randint(2, 9)))
    phrase = lambda a, b: " ".join(word() for _ in range(rng.randint(a, b)))
    sentences = lambda a, b: " ".join(phrase(4, 18).capitalize() + rng.choice(".....!?") for _ in range(rng.randint(a, b)))

    def element(kept, tags, names, inner):
        tag, name = rng.choice(tags.split()), ""
        if names and rng.random() < (0.8 if tag == "div" else 0.4):
            name = f' {rng.choice(["class", "class", "id"])}="{rng.choice([word() + " ", ""])}{rng.choice(names.split())}{rng.choice(["", "-" + word()])}"'
        return f"<{tag}{name}{' data-kept' * kept}>{inner}</{tag}>"

    def links(a, b):
        items = [f'<li><a href="/">{phrase(1, 4)}</a></li>' for _ in range(rng.randint(a, b))]
        return "<ul>" + "".join(items) + "</ul>" if rng.random() < 0.7 else " | ".join(re.sub("</?li>", "", x) for x in items)

    def aside():
        return rng.choice([
            lambda: element(0, "div div aside section", WORDS[1], rng.choice([sentences(1, 3), f"<p>{sentences(1, 2)}</p>", f'<a href="/">{phrase(3, 9)}</a>'])),
            lambda: element(0, "div section", WORDS[7], f"<p>{sentences(1, 3)}</p><button>{word()}</button>"),
            lambda: element(0, "form form div", WORDS[8], f"<label>{phrase(1, 3)}</label><input><button>{word()}</button>"),
            lambda: element(0, "aside div", WORDS[6], f"<h3>{phrase(1, 4)}</h3>" + rng.choice([links(3, 9), f"<p>{sentences(1, 3)}</p>"])),
        ])()

    def article():
        parts = [f"<h1 data-kept>{phrase(1, 12)}</h1>"] if rng.random() < 0.9 else [f"<p data-kept>{sentences(1, 3)}</p>"]
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8, 14])):
            parts.append(rng.choices([f"<p data-kept>{sentences(1, 9)}</p>", f"<p data-kept>{phrase(1, 4)}.</p>", f"<h2 data-kept>{phrase(2, 7)}</h2>",
                                      "<ul data-kept>" + "".join(f"<li data-kept>{phrase(2, 14)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>",
                                      f"<blockquote data-kept>{sentences(1, 3)}</blockquote>", f"<p data-kept>{phrase(3, 9)} <a href='/'>{phrase(1, 5)}</a> {sentences(1, 3)}</p>",
                                      f"<table data-kept><tr data-kept><td data-kept>{phrase(1, 4)}</td><td data-kept>{phrase(1, 4)}</td></tr></table>", aside()],
                                     [12, 2, 2, 1, 1, 2, 0.5, 0.7])[0])
        return element(1, "article article main div section", WORDS[0], "".join(parts))

    def comments():
        return element(0, "section div", WORDS[3], f"<h3>{phrase(1, 3)}</h3>" + "".join(
            element(0, "div li article", WORDS[3], f"<b>{word()}</b><p>{sentences(1, 4)}</p>") for _ in range(rng.randint(1, 6))))

    def page():
        before = [element(0, "header div", WORDS[5], rng.choice([phrase(1, 5), f"<h1>{phrase(1, 3)}</h1>", links(2, 6)]))] * (rng.random() < 0.5)
        before += [element(0, "nav nav div ul", WORDS[2], links(3, 12))] * (rng.random() < 0.8) + [aside() for _ in range(rng.choice([0, 0, 1, 1, 2]))]
        after = [comments()] * (rng.random() < 0.4) + [aside() for _ in range(rng.choice([0, 0, 1, 2]))]
        after += [element(0, "footer footer div", WORDS[4], rng.choice([phrase(2, 12), sentences(1, 4), links(2, 8), f"<p>{sentences(1, 2)}</p>"]))] * (rng.random() < 0.8)
        middle = article()
        if rng.random() < 0.3:
            middle = element(1, "div main", WORDS[0], middle + "".join(after[:1]))
            after = after[1:]
        rng.shuffle(before)
        return f"<html data-kept><body data-kept>{''.join(before)}{middle}{''.join(after)}</body></html>"

    return [page() for _ in range(count)]


def learn(pages: int, seed: int = 5) -> Trees:
    """Trees that tell nodes with main text from others."""
    read = [read_page(source) for source in layouts(pages, seed)]
    return fit_trees(np.array([row for p in read for row in p.features], float), np.array([k for p in read for k in p.kept], float))


def decode(parents: list[int], scores: list[float], change: float) -> list[bool]:
    """The best choice of nodes in which a dropped node has no kept one below it."""
    n = len(parents)
    keep, drop = list(scores), [-s for s in scores]
    for k in range(n - 1, 0, -1):
        up = parents[k]
        keep[up] += max(keep[k], drop[k] - change)
        drop[up] += drop[k]
    kept = [True] * n
    for k in range(1, n):
        kept[k] = kept[parents[k]] and keep[k] >= drop[k] - change
    return kept


def extract_text(pages: DataFrame, *, training_pages: int = 800, change: float = 2.0) -> DataFrame:
    """Extract the main text of every page.

    Returns the columns of ``pages`` without ``html`` and with ``text``: the
    kept blocks in page order, one a line, with character references decoded
    and white space inside a block turned into one blank. ``change`` is the
    evidence (log-odds) needed to drop a part of a kept node.

    Null and empty pages, and those without main text, give an empty text.
    Unclosed tags end where their parent or the next block does; text before
    any tag counts as the page's own. Pages are read one by one, so repeated
    rows get equal texts. An own column ``text`` is replaced.
    """
    pages = pages.drop(*[c for c in pages.columns if c.lower() == "text"])
    trees = learn(training_pages)
    columns = [c for c in pages.columns if c.lower() != "html"]

    def main_text(page: Page, kept: list[bool]) -> str:
        parts: dict[int, list[str]] = {}
        for node, block, text in page.texts:
            if kept[node]:
                parts.setdefault(block, []).append(text)
        lines = (" ".join("".join(part).split()) for part in parts.values())
        return "\n".join(line for line in lines if line)

    def extract(batches):
        for batch in blocks(batches, "html", 1 << 20):
            read = [read_page(source or "") for source in batch.column("html").to_pylist()]
            scores = trees.scores(np.array([row for p in read for row in p.features], float)).tolist()
            texts, at = [], 0
            for page in read:
                texts.append(main_text(page, decode(page.parents, scores[at:at + len(page.parents)], change)))
                at += len(page.parents)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(texts, pa.string())], names=[*columns, "text"])

    schema = ", ".join([*(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in columns), "text string"])
    return pages.withColumnRenamed("HTML", "html").mapInArrow(extract, schema)
