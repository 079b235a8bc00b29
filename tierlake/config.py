"""Load run configuration from a TOML file. Omitted settings keep their defaults."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from pathlib import Path
from typing import Any, TypeVar

from tierlake.settings import AnalysisConfig, TrainingConfig
from tierlake.sources.files import SOURCES, Source
from tierlake.sources.lake import ZONES

Section = TypeVar("Section")


@dataclass(frozen=True)
class Config:
    """Settings from the `[analysis]`, `[training]` and `[sources.<name>]` sections, keyed by attribute name.

    The `[zones]` section sets the path of each zone stored outside the lake's root folder.
    """

    analysis: AnalysisConfig = AnalysisConfig()
    training: TrainingConfig = TrainingConfig()
    sources: Mapping[str, Source] = field(default_factory=SOURCES.copy)
    zones: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> "Config":
        """Load a TOML config file, raising `ValueError` on unknown keys to catch misspelt settings."""
        document = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        sources = document.get("sources", {})
        zones = document.get("zones", {})
        _reject_unknown_keys(document, [section.name for section in fields(cls)])
        _reject_unknown_keys(sources, list(SOURCES))
        _reject_unknown_keys(zones, list(ZONES))
        return cls(
            _apply_overrides(AnalysisConfig(), document.get("analysis", {})),
            _apply_overrides(TrainingConfig(), document.get("training", {})),
            {
                name: _apply_overrides(source, sources.get(name, {}))
                for name, source in SOURCES.items()
            },
            zones,
        )


def _apply_overrides(defaults: Section, overrides: Mapping[str, Any]) -> Section:
    _reject_unknown_keys(overrides, [setting.name for setting in fields(defaults)])
    frozen_overrides = {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in overrides.items()
    }
    return replace(defaults, **frozen_overrides)


def _reject_unknown_keys(settings: Mapping[str, Any], allowed_keys: list[str]) -> None:
    for key in settings:
        if key not in allowed_keys:
            raise ValueError(f"the setting {key!r} is not one of {allowed_keys}")
