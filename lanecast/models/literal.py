"""An offline model for any text task, based on literal matching of labels and field names.

It serves as a baseline for hosted models, and allows testing a task without paying for inference.
"""

import json
import re

from lanecast.operators.text_tasks import TextTask


def _word_after(field_name: str, text: str) -> str | None:
    match = re.search(f"{re.escape(field_name)} ([a-z0-9]+)", text)
    return match[1] if match else None


def _build_response(prompt: str) -> str:
    task, text = TextTask.from_prompt(prompt)
    text = text.lower()
    label = next(
        (label for label in task.labels if label.lower() in text), task.labels[-1]
    )
    fields = {name: _word_after(name.lower(), text) for name in task.fields}
    return json.dumps({"label": label, "fields": fields})


def literal_model(prompts: list[str]) -> list[str]:
    """Respond with the first task label that occurs in the text, defaulting to the last label.

    A field's value is the first run of a-z and 0-9 after its name and a space. Matching is
    case-insensitive.
    """
    return [_build_response(prompt) for prompt in prompts]
