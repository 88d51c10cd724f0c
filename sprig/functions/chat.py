"""Chat messages and their rendering into a model's chat format.

A message list is ``array<struct<role:string, content:string>>``.  A template
is a set of per-role prefixes and suffixes around the stripped content, a
begin-of-text marker and an open generation header; rendering is one
``array_join(transform(...))`` expression, with no Python in the loop.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprig.functions.text import py_strip

MESSAGE = T.StructType([T.StructField("role", T.StringType()), T.StructField("content", T.StringType())])
MESSAGES = T.ArrayType(MESSAGE)


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role prefix and suffix around stripped content."""

    begin: str
    header_open: str
    header_close: str
    end_of_turn: str
    role_names: dict = field(default_factory=dict)

    def prefix(self, role: Column) -> Column:
        name = role
        for src, dst in self.role_names.items():
            name = F.when(role == src, F.lit(dst)).otherwise(name)
        return F.concat(F.lit(self.header_open), name, F.lit(self.header_close))

    def generation_header(self, role: str = "assistant") -> str:
        return f"{self.header_open}{self.role_names.get(role, role)}{self.header_close}"


# Header-style chat format of the Llama 3 instruct models: these marker strings
# must match the model's tokenizer exactly.
HEADER_STYLE = ChatTemplate(
    begin="<|begin_of_text|>",
    header_open="<|start_header_id|>",
    header_close="<|end_header_id|>\n\n",
    end_of_turn="<|eot_id|>",
)


def message(role, content) -> Column:
    role_c = F.lit(role) if isinstance(role, str) else role
    content_c = F.lit(content) if isinstance(content, str) else content
    return F.struct(role_c.cast("string").alias("role"), content_c.cast("string").alias("content"))


def render_chat(messages, template: ChatTemplate = HEADER_STYLE, add_generation_prompt: bool = False) -> Column:
    """Render a message array into one string; null content renders as empty."""
    msgs = F.col(messages) if isinstance(messages, str) else messages
    body = F.array_join(
        F.transform(
            msgs,
            lambda m: F.concat(
                template.prefix(m["role"]),
                py_strip(F.coalesce(m["content"], F.lit(""))),
                F.lit(template.end_of_turn),
            ),
        ),
        "",
    )
    parts = [F.lit(template.begin), body]
    if add_generation_prompt:
        parts.append(F.lit(template.generation_header()))
    return F.concat(*parts)
