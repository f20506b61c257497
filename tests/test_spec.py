from dataclasses import replace
from datetime import date

import pytest

from lapsekit import WEB_PRODUCT


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"end": date(2013, 12, 31)}, "reversed"),
        ({"horizon_days": 0}, "horizon"),
        ({"lookbacks": (0, -1)}, "lookbacks"),
        ({"lookbacks": (7, 7)}, "lookbacks"),
        ({"period_lengths": (1000,)}, "period lengths"),
        ({"actions": (*WEB_PRODUCT.actions, "it's")}, "actions must be"),
        ({"actions": (*WEB_PRODUCT.actions, "SEO")}, "actions must be"),
        ({"activity_actions": ()}, "at least one"),
        ({"mean_actions": ("ed100",)}, "ed100"),
    ],
)
def test_invalid_settings_are_rejected(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(WEB_PRODUCT, **change)


def test_date_range_end_is_exclusive():
    assert len(WEB_PRODUCT.days) == 200
    assert WEB_PRODUCT.days[-1] == WEB_PRODUCT.last_day == date(2014, 7, 19)


def test_settled_keeps_only_days_with_fully_observed_horizon():
    assert WEB_PRODUCT.settled().last_day == date(2014, 7, 4)
    assert (
        replace(WEB_PRODUCT, observed_through=date(2015, 1, 1)).settled().end
        == WEB_PRODUCT.end
    )
    assert replace(WEB_PRODUCT, observed_through=date(2013, 1, 1)).settled().days == []
    with pytest.raises(ValueError, match="observed_through"):
        replace(WEB_PRODUCT, observed_through=None).settled()


def test_fingerprint_depends_on_settings_and_context():
    assert WEB_PRODUCT.fingerprint("logs") == replace(WEB_PRODUCT).fingerprint("logs")
    assert WEB_PRODUCT.fingerprint("logs") != WEB_PRODUCT.fingerprint("other logs")
    assert WEB_PRODUCT.fingerprint() != replace(WEB_PRODUCT, compat=True).fingerprint()
