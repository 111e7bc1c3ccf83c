"""Every module of the library imports on its own."""

from __future__ import annotations

import importlib
import pkgutil

import rivulet


def test_all_modules_import():
    names = [m.name for m in pkgutil.walk_packages(rivulet.__path__, "rivulet.")]
    assert len(names) > 30
    for name in names:
        importlib.import_module(name)
