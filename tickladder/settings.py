"""Deployment settings loaded from a TOML file. See `examples/` for two annotated configs.

`${NAME}` in a string expands to that environment variable, keeping credentials out of the file.
"""

import os
import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from tickladder.sinks.targets import (
    CollectionTargets,
    DocumentFiles,
    FolderTargets,
    Targets,
)
from tickladder.sources.topics import FolderTopic, KafkaTopic, Topic
from tickladder.streaming.runner import StreamSettings


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


@dataclass(frozen=True)
class Settings:
    """Deployment settings, resolved and validated lazily when a job requests them."""

    values: Mapping[str, Any] = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None, overrides: Sequence[str] = ()) -> "Settings":
        """Read the file, if there is one, and apply overrides like `stream.lateness_s=30`."""
        values = {}
        if path:
            try:
                with open(path, "rb") as file:
                    values = tomllib.load(file)
            except (OSError, tomllib.TOMLDecodeError) as exc:
                raise SettingsError(f"can't read {path}: {exc}") from exc
        for override in overrides:
            _apply_override(values, override)
        return cls(values)

    def get(self, name: str, default: Any = None) -> Any:
        """Look up a setting by its dotted name, such as `tables.price_ticks`."""
        value = self.values
        for key in name.split("."):
            if not isinstance(value, Mapping) or key not in value:
                return default
            value = value[key]
        return _expand_env_vars(value)

    def require(self, name: str) -> Any:
        if (value := self.get(name)) is None:
            raise SettingsError(f"this job needs the setting {name}")
        return value

    def topic(self, role: str) -> Topic:
        """Return the topic configured for `role`: `ticks`, `stats` or `scores`."""
        return self._build(
            f"topics.{role}", {"path": FolderTopic, "servers": KafkaTopic}
        )

    def targets(self) -> Targets:
        types = {
            "path": FolderTargets,
            "database": CollectionTargets,
            "export_path": DocumentFiles,
        }
        return self._build("targets", types)

    def stream(self) -> StreamSettings:
        return self._build("stream", {"checkpoint": StreamSettings})

    def _build[T](self, name: str, types: Mapping[str, type[T]]) -> T:
        """Instantiate the first class in `types` whose discriminator key is in the section."""
        section = self.require(name)
        for key, config_type in types.items():
            if key in section:
                try:
                    return config_type(**section)
                except (TypeError, ValueError) as exc:
                    raise SettingsError(f"[{name}]: {exc}") from exc
        raise SettingsError(f"[{name}] needs {' or '.join(types)}")


def _apply_override(values: dict[str, Any], assignment: str) -> None:
    name, separator, raw_value = assignment.partition("=")
    if not separator:
        raise SettingsError(f"an override has the form NAME=VALUE, not {assignment!r}")
    # Spark config keys contain dots, so don't split them into nested sections.
    *sections, key = ("spark", name) if name.startswith("spark.") else name.split(".")
    for section in sections:
        values = values.setdefault(section, {})
    try:
        values[key] = tomllib.loads(f"value = {raw_value}")["value"]
    except tomllib.TOMLDecodeError:
        values[key] = raw_value


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    if not isinstance(value, str):
        return value
    try:
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
    except KeyError as exc:
        raise SettingsError(f"the environment variable {exc} is not set") from None
