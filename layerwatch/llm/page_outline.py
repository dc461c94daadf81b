"""Parse a possibly malformed HTML page into containers and their text blocks.

Boilerplate, such as menus, adverts and comments, is detected by tag or by class, id or role, and is excluded from its
enclosing containers. Because names can mislead, boilerplate elements and their descendants remain candidates for the
main content, with a lower weight.
"""

import html
import re
from dataclasses import dataclass
from enum import Enum, auto
from operator import attrgetter
from typing import NamedTuple

import xxhash

# HTML tags grouped by how the parser treats them.
CONTAINER_TAGS = frozenset("article center div main ol section table td ul".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
HIDDEN_TAGS = frozenset("audio button canvas object select svg template video".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = frozenset(
    "address blockquote body br caption dd details dl dt fieldset figcaption figure hr li p pre summary th tr".split()
).union(CONTAINER_TAGS, BOILERPLATE_TAGS, HEADING_TAGS)
UNNESTED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
TEXT_TAGS = frozenset("blockquote code dd li p pre".split()).union(HEADING_TAGS)
AUTO_CLOSING_TAGS = frozenset("a dd dt li p td th tr".split())

# Words in a class, id or role that mark an element as boilerplate or as content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Words that describe only an element's position or layout.
LAYOUT_WORDS = frozenset(
    "area bar block bottom box buttons container inner item left links list page posts primary right section site slot "
    "top unit widget wrap wrapper".split()
)

# Multiplier applied to a container's score for each level of boilerplate nesting.
BOILERPLATE_WEIGHT = 0.2

# Minimum number of non-link characters for an element to count as prose rather than a label.
PROSE_CHARS = 100

# The fraction of a container's score propagated to its parent, and the multiplier for a content tag or name.
DECAY, CONTENT_BONUS = 0.5, 1.25

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_STATE_CLASS_PATTERN = re.compile(
    r"(?:has|is|no|with|tag|topic|category|author|format|status)[-_]"
)
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_][^-_]*\d.*|\d.*")
_NAME_WORD_PATTERN = re.compile(r"\b(?:[A-Z]?[a-z]+|[A-Z]+)(?=[A-Z]|\d*\b)|[A-Z][a-z]+")


class ElementRole(Enum):
    """The role inferred from an element's tag and names.

    ``FURNITURE`` is boilerplate. ``DOUBTFUL`` means a name contains a boilerplate word but is ambiguous.
    """

    PLAIN = auto()
    CONTENT = auto()
    FURNITURE = auto()
    DOUBTFUL = auto()


@dataclass(eq=False)
class Container:
    """A candidate element for the main content. ``path`` is a hash of its normalised DOM path.

    ``role`` is inferred from its tag and names, and ``depth`` counts the boilerplate containers among itself and its
    ancestors. Inside an article's header, ``headed`` is the container that its headings are assigned to.
    """

    parent: "Container | None"
    path: int
    tag: str = ""
    role: ElementRole = ElementRole.PLAIN
    bonus: float = 1.0
    depth: int = 0
    score: float = 0.0
    chars: int = 0
    heading_chars: int = 0
    link_chars: int = 0
    links: int = 0
    unnamed_children: int = 0
    headed: "Container | None" = None

    @property
    def whole(self) -> "Container | None":
        """The parent that this container contributes to, or None if it is boilerplate or the root."""
        is_label = self.role is ElementRole.DOUBTFUL and self.score < PROSE_CHARS
        return None if self.role is ElementRole.FURNITURE or is_label else self.parent

    def with_headline(self) -> "Container":
        """Return the enclosing article element if any, else the parent if it adds only headings, else self."""
        ancestor = self
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.whole
        adds_headings = (
            self.whole and 0 < self.whole.heading_chars == self.whole.chars - self.chars
        )
        return ancestor or (self.whole if adds_headings else self)

    def is_menu(self) -> bool:
        """Return whether the container has several links and consists mostly of link text."""
        return self.links >= 3 and self.link_chars >= 0.8 * self.chars


class _OpenElement(NamedTuple):
    """An entry on the open-element stack: its nearest container, and whether its text is hidden or inside a link."""

    tag: str
    container: Container
    is_hidden: bool = False
    in_link: bool = False


class PageOutline:
    """A parsed page: its ``containers``, parents first, and its visible text ``blocks``, in document order."""

    def __init__(self, page: str) -> None:
        self.containers = [Container(None, 0)]
        self.blocks: list[tuple[Container, str]] = []
        self._open = [_OpenElement("", self.containers[0])]
        self._depths = {}
        self._run, self._run_owner = [], self.containers[0]

        position = 0
        for match in _MARKUP_PATTERN.finditer(page):
            if match.start() > position:
                self._add_text(page[position : match.start()])
            position = match.end()
            _, slash, tag, attributes = match.groups()
            if tag:
                self._add_tag(tag.lower(), attributes, bool(slash))
        self._add_text(page[position:])
        self._end_block()

        for child in reversed(self.containers):
            if child.whole and not child.is_menu():
                child.parent.score += DECAY * child.score
                child.parent.chars += child.chars
        for child in self.containers[1:]:
            child.depth = child.parent.depth + (not child.whole)

    def best_path(self) -> int | None:
        """Return the path of the container that scores highest on non-link text, or None if there is no such text.

        A container inside boilerplate must score at least ``PROSE_CHARS``, and cannot outrank an element marked as
        content outside that boilerplate.
        """
        content_depths = (
            container.depth
            for container in self.containers
            if container.role is ElementRole.CONTENT
        )
        max_depth = min(content_depths, default=len(self.containers))

        def weighted_score(container: Container) -> float:
            is_eligible = container.depth <= max_depth and (
                not container.depth or container.score >= PROSE_CHARS
            )
            return (
                is_eligible
                * container.score
                * container.bonus
                * BOILERPLATE_WEIGHT**container.depth
            )

        best = max(self.containers, key=weighted_score)
        return best.with_headline().path if weighted_score(best) else None

    def text_at(self, path: int | None) -> str:
        """Return the text blocks of the containers at ``path``, one per line, excluding boilerplate.

        Article elements are self-contained, so if several match, only the best is used; the others are teasers.
        """
        matches = [
            container
            for container in self.containers
            if container.path == path and not container.is_menu()
        ]
        selected = (
            {max(matches, key=attrgetter("score"))}
            if matches and matches[0].tag == "article"
            else set(matches)
        )
        for container in self.containers:
            if container.whole in selected and not container.is_menu():
                selected.add(container)
        return "\n".join(
            text for container, text in self.blocks if container in selected
        )

    def _add_text(self, raw_text: str) -> None:
        _, container, is_hidden, in_link = self._open[-1]
        if not is_hidden:
            if container is not self._run_owner:
                self._end_block()
                self._run_owner = container
            self._run.append(html.unescape(raw_text))
            n_chars = len(self._run[-1].strip().strip("|/·•»"))
            container.chars += n_chars
            container.heading_chars += n_chars * any(
                map(self._depths.get, HEADING_TAGS)
            )
            container.link_chars += n_chars * in_link
            container.score += n_chars * (not in_link)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self.blocks.append((self._run_owner, text))
        self._run.clear()

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in BLOCK_TAGS:
            if self._run:
                self._end_block()
            if tag != "br":
                self._close("p")
        if is_end_tag or tag in AUTO_CLOSING_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if (
            not is_end_tag
            and tag not in UNNESTED_TAGS
            and (tag in BLOCK_TAGS or not attributes.endswith("/"))
        ):
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(self._element(tag, attributes))

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if depths := self._depths.get(tag):
            depth = depths[-1]
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _element(self, tag: str, attributes: str) -> _OpenElement:
        _, container, is_hidden, in_link = self._open[-1]
        stems, names, has_hidden_attr = _parse_attributes(attributes)
        if is_hidden := tag != "main" and (
            is_hidden or has_hidden_attr or tag in HIDDEN_TAGS
        ):
            return _OpenElement(tag, container, is_hidden, in_link)

        # Names on headings and on inline elements within text describe their topic or style rather than their role.
        is_text = (
            tag in HEADING_TAGS
            or tag not in BLOCK_TAGS
            and any(map(self._depths.get, TEXT_TAGS))
        )
        role = ElementRole.PLAIN if is_text else _classify_element(tag, names)
        if tag in HEADING_TAGS and container.headed:
            container = container.headed
        elif tag in CONTAINER_TAGS or role in (
            ElementRole.FURNITURE,
            ElementRole.DOUBTFUL,
        ):
            if not stems and tag in ("div", "td"):
                container.unnamed_children += 1
                stems = container.unnamed_children
            path = xxhash.xxh64_intdigest(f"{tag}.{stems}", container.path) >> 1
            words = {tag}.union(*names)
            container = Container(
                container,
                path,
                tag,
                role,
                CONTENT_BONUS if words & CONTENT_WORDS else 1.0,
            )
            if "header" in words and self._depths.get("article"):
                container.headed = container.parent.headed or container.parent
            elif role is not ElementRole.FURNITURE:
                container.headed = container.parent.headed
            self.containers.append(container)
        is_link = tag == "a" and "href" in attributes.lower()
        container.links += is_link
        return _OpenElement(tag, container, is_hidden, in_link or is_link)


def _classify_element(tag: str, names: list[list[str]]) -> ElementRole:
    """Classify an element by its tag and tokenised names.

    A name with a boilerplate word marks boilerplate if it ends in one, as in ``user-comments``, or if all its other
    words are known boilerplate, layout or content words.
    """
    if tag in BOILERPLATE_TAGS:
        return ElementRole.FURNITURE
    flagged_names = [
        words for words in names if not BOILERPLATE_WORDS.isdisjoint(words)
    ]
    is_content = any(words and CONTENT_WORDS.issuperset(words) for words in names)
    if tag == "main" or is_content and tag == "article":
        return ElementRole.CONTENT
    known_words = BOILERPLATE_WORDS, LAYOUT_WORDS, CONTENT_WORDS
    if any(
        words[-1] in BOILERPLATE_WORDS or not set(words).difference(*known_words)
        for words in flagged_names
    ):
        return ElementRole.FURNITURE
    if is_content or tag == "article":
        return ElementRole.CONTENT
    return (
        ElementRole.DOUBTFUL
        if flagged_names and tag != "section"
        else ElementRole.PLAIN
    )


def _parse_attributes(attributes: str) -> tuple[str, list[list[str]], bool]:
    """Return an element's names stripped of page-specific parts, the words of each name, and whether it is hidden."""
    if not attributes:
        return "", [], False
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if attrs.keys().isdisjoint(("class", "id", "role")):
        return "", [], is_hidden
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not _STATE_CLASS_PATTERN.match(name)
    ]
    stems = {
        _NUMERIC_SUFFIX_PATTERN.sub("", name).lower()
        for name in classes or [attrs.get("id", "")]
    }
    raw_names = [*classes, attrs.get("id", ""), attrs.get("role", "")]
    names = [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name.replace("_", " "))]
        for name in raw_names
    ]
    return ".".join(sorted(stems)), names, is_hidden
