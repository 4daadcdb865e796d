"""Persist run settings so that a restart with the same id resumes the same run."""

from dataclasses import replace
from datetime import datetime

from seatkeeper.run import Run
from seatkeeper.sources.files import Location, write_json_once


def pin_settings(run_dir: Location, pinned: dict, **metadata: str) -> dict:
    """Persist settings once and return the stored values. Raise if a pinned setting has changed."""
    stored = write_json_once(pinned | metadata, run_dir / "settings.json")
    if changed := [
        f"{name}={stored[name]}" for name in pinned if stored[name] != pinned[name]
    ]:
        raise ValueError(f"{run_dir.name} was started with {', '.join(changed)}")
    return stored


def begin_run(run: Run, job_name: str, default_id: str) -> str:
    """Reserve the run id for a job and return it.

    A restart restores the original ``as_of`` timestamp, so a run always has one reference time.
    """
    settings = run.settings
    run_id = settings.run_id or default_id
    pinned = {
        "job": job_name,
        "dry_run": settings.dry_run,
        "inactivity_days": settings.inactivity_days,
        "hours_back": settings.hours_back,
    }
    stored = pin_settings(
        run.outputs.run_folder(run_id), pinned, as_of=settings.as_of.isoformat()
    )
    run.settings = replace(settings, as_of=datetime.fromisoformat(stored["as_of"]))
    return run_id
