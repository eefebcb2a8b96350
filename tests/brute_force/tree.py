"""A minimal DOM tree built with the standard library's HTML parser."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}


@dataclass(eq=False)
class Node:
    """An element or text node. Visible text is tagged ``#piece`` and invisible text ``#hidden``."""

    tag: str
    parent: "Node | None" = None
    attributes: dict = field(default_factory=dict)
    content: str = ""
    children: list = field(default_factory=list)

    def below(self, *tags: str) -> list["Node"]:
        descendants, stack = [], self.children[::-1]
        while stack:
            node = stack.pop()
            stack += node.children[::-1]
            if not tags or node.tag in tags:
                descendants.append(node)
        return descendants

    def text(self, separator: str = " ") -> str:
        return separator.join(node.content for node in self.below("#piece"))

    def mentions(self, word: str) -> bool:
        return any(
            word in text
            for node in [self, *self.below()]
            for text in [node.content, *node.attributes.values()]
        )

    def next_element(self) -> "Node | None":
        next_siblings = (
            self.parent.children[self.parent.children.index(self) + 1 :]
            if self.parent
            else []
        )
        return next(
            (node for node in next_siblings if not node.tag.startswith("#")), None
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("#page")
        self.pending = ""

    def add(self, tag: str, **kwargs) -> Node:
        self.flush()
        self.current.children.append(Node(tag, self.current, **kwargs))
        return self.current.children[-1]

    def flush(self):
        content, self.pending = self.pending.strip(), ""
        if content:
            self.add(
                "#hidden" if self.current.tag in ("script", "style") else "#piece",
                content=content,
            )

    def handle_data(self, data):
        self.pending += data

    def handle_startendtag(self, tag, attrs):
        return self.add(tag, attributes={name: value or "" for name, value in attrs})

    def handle_starttag(self, tag, attrs):
        element = self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.current = element

    def handle_endtag(self, tag):
        self.flush()
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.current = node.parent

    def handle_comment(self, data):
        self.add("#hidden", content=data)

    handle_decl = handle_pi = unknown_decl = handle_comment


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.flush()
    return builder.root
