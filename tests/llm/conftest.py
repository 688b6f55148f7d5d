from __future__ import annotations

import pytest

from stallbook.llm import decontamination
from stallbook.llm.latent_space import LatentSpace, fit_latent_space


@pytest.fixture
def fitted_spaces(monkeypatch) -> list[LatentSpace]:
    """Record the latent spaces fitted by benchmark decontamination during the test."""
    spaces = []

    def fit_and_record(*args, **kwargs) -> LatentSpace:
        spaces.append(fit_latent_space(*args, **kwargs))
        return spaces[-1]

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_and_record)
    return spaces
