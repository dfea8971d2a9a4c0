import pytest

from foldwise import cli
from foldwise.plans.houses import table


@pytest.mark.parametrize("job", ["--help", *cli.JOBS])
def test_help_prints_usage_for_every_job(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "usage: foldwise" in capsys.readouterr().out
