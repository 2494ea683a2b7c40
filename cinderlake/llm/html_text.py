"""Extract the main text of web pages with templates deduced from the pages of each host.

Every element path, alone and with each of its classes, and every block of text on a page is a token.
Tokens of one host that occur equally often on each page form an equivalence class. A class that holds
elements marks a group of pages with one layout: the texts in it are part of that layout's template,
while text that changes fills a slot. Occurrence vectors are compared by a hash that
merges in any order, so they are never gathered; a large host costs rows, not memory.

The template only finds the region of the article: what stands around the elements with changing
text is dropped, and nothing inside them, repeated or not. A page that marks its article or main
element needs no template. Menus, footers, adverts and the like with changing text are told by the
elements around them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.llm.encoding import rows_of

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[^<]+|<", re.S)
#: The same for what follows a quotation mark that nothing closes.
LOOSE_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|[^<]+|<", re.S)
UNSHOWN = re.compile(r"display\s*:\s*none")
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
NAME = re.compile(r"[a-z]+")

BLOCKS = set("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr
ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = set("script style noscript template textarea title iframe svg".split())
ASIDE_ELEMENTS = set("head nav footer aside button select menu dialog".split()) | UNREAD
#: Words that mark what stands around an article, if a class, id or role holds no words but these and those of place.
ASIDE_NAMES = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice
notices popup promo promotion related replies reply share sharing sidebar social sponsor sponsored subscribe
toolbar widget""".split())
PLACE_NAMES = set("""area bar bottom box buttons container global inner left links list main outer right reader readers section site top
user users wrap wrapper""".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
CLOSERS = set().union(*CLOSED_BY.values())
#: Elements that hold one text; what stands around it is their parent.
TEXT_ELEMENTS = {"p", "li", "dt", "dd", "td", "th", "tr", "pre", "figcaption", "summary"} | HEADINGS
KEY_BITS = 63
#: Two pages can't tell a template from an article published twice.
FEWEST_PAGES = 3
#: Parts into which each host's pages are dealt when they meet its template, for hosts with most of the pages.
SALTS = 64


def read_attributes(attributes: str) -> dict[str, str]:
    """Values by name in lower case; of a repeated name, the first counts."""
    if not attributes.strip():
        return {}
    return {key.lower(): value.strip("\"'").lower() for key, value in reversed(ATTRIBUTE.findall(attributes))}


def is_aside(name: str, values: dict[str, str], within_article: bool) -> bool:
    """Whether an element holds something other than the page's main text."""
    if name in ASIDE_ELEMENTS or name == "header" and not within_article:
        return True
    if "hidden" in values or UNSHOWN.search(values.get("style", "")):
        return True
    if name in ("html", "body", "main"):
        return False
    names = [*values.get("class", "").split(), *values.get("role", "").split()]
    if not within_article and name not in HEADINGS:  # ids within an article are mostly made from its headings
        names.append(values.get("id", ""))
    return any(marks_aside(NAME.findall(each), within_article) for each in names)


def marks_aside(words: list[str], within_article: bool) -> bool:
    """Whether the words of one name say nothing but that its element stands beside the main text."""
    marks = ASIDE_NAMES.intersection(words)
    return marks.issuperset(set(words) - PLACE_NAMES) and bool(marks - {"header"} if within_article else marks)


def read_page(page: str | None) -> tuple[Counter, list[tuple[str, str]], list[tuple[int, int]] | None]:
    """How often each element path of the main text occurs, alone and with each class, and its blocks of text as (path, text).

    Paths are hashes of the elements on them. If the page has an article or main element, only text
    within one is main text; else the third value tells which blocks the element around each block
    holds, as (first, last). A form counts only if it holds an article, main or h1 element. White
    space in a block, line breaks included, becomes one space; character references are decoded.
    Time and memory grow with the length of the page, however broken it is.
    """
    paths, blocks, part = Counter(), [], []
    open_elements: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # name, path, aside, in article
    around, ranges, parents = [0], {}, []  # numbers of the open elements, their first and last blocks, each block's element
    open_names, forms, form_of, telling = Counter(), [], [], set()

    def close_elements(depth):
        for (name, *_), number in zip(open_elements[depth:], around[depth:], strict=True):
            open_names[name] -= 1
            if name == "form":
                forms.pop()
            ranges[number][1] = len(blocks) - 1
        del open_elements[depth:], around[depth:]

    def close_block():
        text = " ".join(html.unescape("".join(part)).split())
        part.clear()
        if text:
            depth = next(i for i in range(len(open_elements) - 1, -1, -1) if not open_elements[i][2])
            _, path, _, in_article = open_elements[depth]
            while depth > 0 and open_elements[depth][0] in TEXT_ELEMENTS:
                depth -= 1
            blocks.append((path, text, in_article))
            parents.append(around[depth])
            form_of.append(tuple(forms))

    page, at, markup, number = page or "", 0, MARKUP, 0
    ranges[0], last_tag = [0, 0], page.rfind(">")
    while at < len(page):
        if at > last_tag:  # no tag ends here
            if not open_elements[-1][2]:
                part.append(page[at:])
            break
        found = markup.match(page, at)
        if found[0] == "<" and page[at + 1:at + 2].strip("/").isalpha():
            markup = LOOSE_MARKUP
            found = markup.match(page, at)
        at = found.end()
        closing, name, attributes = found.groups()
        if name is None:
            if page[found.start()] != "<" or at == found.start() + 1:
                if not open_elements[-1][2]:
                    part.append(found[0])
            continue
        name = name.lower()
        if name in BLOCKS and not open_elements[-1][2]:
            close_block()
        if closing:
            if open_names[name]:
                depth = next(i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == name)
                if any(element[0] in BLOCKS and not element[2] for element in open_elements[depth:]):
                    close_block()
                close_elements(depth)
            continue
        if name in UNREAD:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            part.append(" ")
            continue
        for i in range(len(open_elements) - 1, 0, -1) if name in CLOSERS else ():
            if name in CLOSED_BY.get(open_elements[i][0], ()):
                if not open_elements[i][2]:
                    close_block()
                close_elements(i)
                break
            if open_elements[i][0] in BLOCKS | ASIDE_ELEMENTS:
                break
        _, path, aside, in_article = open_elements[-1]
        inside = in_article or name in ("article", "main")
        path = f"{key_of(path, name):x}" if name in BLOCKS else path
        values = read_attributes(attributes)
        aside = aside or is_aside(name, values, in_article)
        open_elements.append((name, path, aside, inside and not aside))
        number += 1
        around.append(number)
        ranges[number] = [len(blocks), len(blocks)]
        open_names[name] += 1
        if name == "form":
            forms.append(number)
        elif name in ("article", "main", "h1") and not aside:
            telling.update(forms)
        if not aside and name in BLOCKS:
            paths.update([path, *(f"{path}.{word}" for word in set(values.get("class", "").split()))])
    close_block()
    close_elements(0)
    if any(in_article for *_, in_article in blocks):
        return paths, [(path, text) for path, text, in_article in blocks if in_article], None
    kept = [i for i, held in enumerate(form_of) if telling.issuperset(held)]
    around_kept = [0, *accumulate(int(telling.issuperset(held)) for held in form_of)]
    held = [(around_kept[ranges[parents[i]][0]], around_kept[ranges[parents[i]][1] + 1] - 1) for i in kept]
    return paths, [blocks[i][:2] for i in kept], held


def key_of(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) >> (64 - KEY_BITS)


def host_column() -> Column:
    """The host of a URL in lower case; pages without one form a group of their own."""
    return F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def template_texts(pages: DataFrame, least_pages: int = 10) -> DataFrame:
    """host and texts: keys of the text blocks that belong to the host's template.

    Such a block is in one equivalence class with the page itself or with an element of the main text.
    That class must be on a third of the host's different pages, but on no fewer than ``FEWEST_PAGES`` and
    no more than ``least_pages`` need be. Unless it is on ``least_pages`` and half of the host's pages, its
    texts must also make up less than half of what its pages say, or they are copies of one article.
    """
    def read(batches):
        for batch in batches:
            rows = []
            for host, page in rows_of([batch], "host", "html"):
                paths, blocks, _ = read_page(page)
                same_page, size = key_of(page or ""), sum(len(text) for _, text in blocks)
                rows.append((host, 0, 0, 1, same_page, size))
                rows += [(host, key_of(path), 0, n, same_page, size) for path, n in paths.items()]
                rows += [(host, key_of(path), key_of(path, text), n, same_page, n * len(text))
                         for (path, text), n in Counter(blocks).items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True), (pa.string(), *[pa.int64()] * 5), strict=True)], ["host", "path", "text", "n", "page", "size"])

    found = pages.select(host_column().alias("host"), "html").mapInArrow(
        read, "host string, path long, text long, n long, page long, size long")
    vector = F.struct(F.bit_xor(F.xxhash64("page", "n")), F.sum("n"), F.count("*")).alias("vector")
    tokens = found.groupBy("host", "path", "text").agg(
        vector, F.count("*").alias("pages"), F.approx_count_distinct("page").alias("different"), F.sum("size").alias("size"))
    of_text = lambda name: F.when(F.col("text") != 0, F.col(name))
    layouts = tokens.where(F.col("pages") >= FEWEST_PAGES).groupBy("host", "vector").agg(
        F.max("pages").alias("pages"), F.max("different").alias("different"), F.collect_set(of_text("text")).alias("texts"),
        F.sum(of_text("size")).alias("size"), F.max(F.when(F.col("text") == 0, F.col("size"))).alias("page_size")).where("page_size IS NOT NULL")
    hosts = layouts.groupBy("host").agg(
        F.max("pages").alias("all_pages"), F.max("different").alias("all_different"), F.collect_list(F.when(
            F.size("texts") > 0, F.struct("pages", "different", "texts", "size", "page_size"))).alias("layouts"))
    needed = F.least(F.lit(least_pages), F.greatest(F.lit(FEWEST_PAGES), F.ceil(F.col("all_different") / 3)))
    valid = F.filter("layouts", lambda found: (found["different"] >= needed) & (
        (found["different"] >= least_pages) & (2 * found["pages"] >= F.col("all_pages")) | (2 * found["size"] < found["page_size"])))
    return hosts.select("host", F.flatten(valid["texts"]).alias("texts"))


def extract_text(pages: DataFrame, least_pages: int = 10) -> DataFrame:
    """page_id, url and text: the main text of each page, one line per block.

    ``pages`` needs page_id, url and html; other columns are ignored. Null and empty pages, and those
    without main text, get an empty text. Repeated rows stay.
    """
    def read(batches):
        block = pa.list_(pa.struct([("key", pa.int64()), ("text", pa.string()), ("first", pa.int32()), ("last", pa.int32())]))
        for batch in batches:
            found = []
            for page in batch["html"].to_pylist():
                _, texts, held = read_page(page)
                found.append([{"key": key_of(path, text), "text": text, "first": first, "last": last} for (path, text), (first, last)
                              in zip(texts, held if held is not None else [(None, None)] * len(texts), strict=True)])
            yield pa.RecordBatch.from_arrays([batch["page_id"].cast(pa.int64()), batch["url"], batch["host"],
                                              pa.array(found, block)], ["page_id", "url", "host", "blocks"])

    blocks = pages.select("page_id", "url", host_column().alias("host"), "html").mapInArrow(
        read, "page_id long, url string, host string, blocks array<struct<key: long, text: string, first: int, last: int>>")
    blocks = blocks.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)))
    templates = template_texts(pages, least_pages).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<bigint>")))
    joined = blocks.join(templates, ["host", "salt"], "left")
    slots = F.filter(F.transform("blocks", lambda b, i: F.when(F.col("texts").isNull() | ~F.array_contains("texts", b["key"]), i)), lambda i: i.isNotNull())
    return joined.withColumn("slots", slots).select("page_id", "url", F.array_join(F.filter("blocks", in_region)["text"], "\n").alias("text"))


def in_region(block: Column, place: Column) -> Column:
    """Whether a block belongs to the article, given the places of all blocks that the template doesn't hold.

    It does if it is one of them or the element around it holds one. Where that element holds the
    whole page, it must stand between two of them.
    """
    whole = (block["first"] == 0) & (block["last"] == F.size("blocks") - 1)
    return (block["first"].isNull() | F.array_contains("slots", place) | F.when(
        whole, (F.array_min("slots") < place) & (place < F.array_max("slots"))).otherwise(
        F.exists("slots", lambda slot: slot.between(block["first"], block["last"]))))
