"""Typed content parts and the chat template used to render and parse conversation turns."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, singledispatchmethod
from itertools import groupby
from typing import NamedTuple


@dataclass(frozen=True)
class Text:
    text: str


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: float
    height: float


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: float


Part = Text | Image | Audio | Document


def parse_parts(content: list[dict | None] | None) -> Iterator[Part]:
    """Parse a turn's parts, merging adjacent text parts so that no control string can span two.

    A part with an unknown or missing `type` is a document if it has a `uri`, and text otherwise.
    Numeric fields that are missing, non-finite or non-positive default to 0.
    """

    def parse_part(part: dict) -> Part:
        def get_numeric_field(name: str) -> float:
            value = part.get(name) or 0
            return value if 0 < value < 2**31 else 0

        part_type, uri = part.get("type"), part.get("uri")
        if part_type == "image":
            return Image(uri, get_numeric_field("width"), get_numeric_field("height"))
        if part_type == "audio":
            return Audio(uri, get_numeric_field("seconds"))
        if part_type == "document" or (part_type != "text" and uri):
            return Document(uri, get_numeric_field("pages"))
        return Text(part.get("text") or "")

    for part_class, group in groupby(
        (parse_part(part) for part in content or () if part), type
    ):
        yield from (
            [Text("".join(part.text for part in group))]
            if part_class is Text
            else group
        )


@dataclass(frozen=True)
class TokenCosts:
    """Token costs of encoded attachments. Each counts as at least one tile, second or page."""

    tile_pixels: int = 512
    per_tile: int = 256
    per_second: int = 25
    per_page: int = 512


@dataclass(frozen=True)
class Template:
    """The control strings of a chat format.

    Text is escaped by doubling backslashes and inserting one after the first character of each
    control string. This prevents marker injection, and unescaping restores the original text.

    Attributes:
        turns: The opening and closing markers for each role.
        other_role: The role name prefix, role name suffix and closing marker for any other role.
        placeholders: The placeholder for each attachment type.
        trained_roles: The roles whose text contributes to the training loss.
    """

    begin: str = "<s>"
    turns: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    placeholders: Mapping[str, str] = field(
        default_factory=lambda: {
            "image": "[IMG]",
            "audio": "[AUDIO]",
            "document": "[DOC]",
        }
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_prefix = any(
                other.startswith(control) for other in self.controls - {control}
            )
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{control!r} cannot be told apart from escapes and other markers"
                )

    @cached_property
    def controls(self) -> frozenset[str]:
        markers = (marker for pair in self.turns.values() for marker in pair)
        return frozenset(
            [self.begin, *markers, *self.other_role, *self.placeholders.values()]
        )

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(
            "({})".format("|".join(map(re.escape, sorted(self.controls))))
        )

    def escape(self, text: str) -> str:
        escaped = text.replace("\\", "\\\\")
        return self._control.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", escaped
        )

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn, keeping attachment placeholders."""
        role_by_marker = {opening: role for role, (opening, _) in self.turns.items()}
        closing_markers = {closing for _, closing in self.turns.values()} | {
            self.other_role[2]
        }
        _, *pieces = self._control.split(formatted)
        role, fragments = "", []
        for control, text in zip(pieces[::2], map(self.unescape, pieces[1::2])):
            if control in closing_markers:
                yield role, "".join(fragments)
            elif control in self.placeholders.values():
                fragments += control, text
            elif control == self.other_role[0]:
                role = text
            else:
                role, fragments = role_by_marker.get(control, role), [text]


class Attachment(NamedTuple):
    """An attachment placeholder with its turn index, character offset and expanded token count."""

    kind: str
    uri: str | None
    turn_index: int
    start: int
    n_tokens: int


class Transcript:
    """Visitor that renders the parts of consecutive turns into a single string.

    Attributes:
        length: The number of code points written so far.
        texts: The escaped text fragments between control strings.
        reserved_tokens: One token per marker, plus the expanded token count of each attachment.
        loss_spans: The start and end offsets of each text part from a trained role.
    """

    def __init__(self, template: Template, costs: TokenCosts):
        self._template, self._costs = template, costs
        self._written: list[str] = []
        self._is_trained = False
        self.length = self.n_turns = self.reserved_tokens = 0
        self.texts: list[str] = []
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[Attachment] = []
        self._mark(template.begin)

    def __str__(self) -> str:
        return "".join(self._written)

    def add_turn(self, role: str, parts: Iterator[Part]) -> None:
        if role in self._template.turns:
            opening, closing = self._template.turns[role]
        else:
            role_prefix, opening, closing = self._template.other_role
            self._mark(role_prefix)
            self._say(role)
        self._is_trained = role in self._template.trained_roles
        self._mark(opening)
        for part in parts:
            self.visit(part)
        self._mark(closing)
        self.n_turns += 1

    @singledispatchmethod
    def visit(self, part: Part) -> None:
        raise TypeError(f"{part!r} is no content part")

    @visit.register
    def _visit_text(self, part: Text) -> None:
        start = self.length
        self._say(part.text)
        if self._is_trained and part.text:
            self.loss_spans.append((start, self.length))

    @visit.register
    def _visit_image(self, part: Image) -> None:
        tile_size = self._costs.tile_pixels
        tile_cols = _units(part.width / tile_size)
        tile_rows = _units(part.height / tile_size)
        self._attach("image", part.uri, tile_cols * tile_rows * self._costs.per_tile)

    @visit.register
    def _visit_audio(self, part: Audio) -> None:
        self._attach("audio", part.uri, _units(part.seconds) * self._costs.per_second)

    @visit.register
    def _visit_document(self, part: Document) -> None:
        self._attach("document", part.uri, _units(part.pages) * self._costs.per_page)

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self.attachments.append(
            Attachment(kind, uri, self.n_turns, self.length, n_tokens)
        )
        self._mark(self._template.placeholders[kind], n_tokens)

    def _mark(self, control: str, n_tokens: int = 1) -> None:
        self._write(control)
        self.reserved_tokens += n_tokens

    def _say(self, text: str) -> None:
        self.texts.append(self._template.escape(text))
        self._write(self.texts[-1])

    def _write(self, text: str) -> None:
        self._written.append(text)
        self.length += len(text)


def _units(amount: float) -> int:
    return max(1, math.ceil(amount))
