"""Small text dataset in the production directory layout. Users and malformed lines are synthetic."""

from lapsewatch.plans.settings import Settings
from tests.support import make_cargo_line, make_user_line, write_lines

CARGO_LOG = {
    "20170401": [make_cargo_line("daily", "20170401")],
    "20170501": [
        make_cargo_line("daily", "20170501"),
        make_cargo_line("owner", "20170501"),
        "",
        "cut#off",
    ],
    "20170502": [
        make_cargo_line("daily", "20170502"),
        make_cargo_line("daily", "20170502"),
    ],
    "20170505": [
        make_cargo_line("daily", "20170503"),
        make_cargo_line("owner", "20170505"),
    ],
    "20170510": [
        make_cargo_line("once", "20170510"),
        make_cargo_line("stranger", "20170510"),
    ],
    "20170511": [make_cargo_line("daily", "20170511")],
}
USER_LINES = [
    make_user_line("daily"),
    make_user_line("daily"),
    make_user_line("once"),
    make_user_line("owner", "1"),
]
HISTORY = ["daily#(0,1,0.500)\t(9,1,0.500)#20170301", "gone#(1,1,0.950)#20170101"]

# Expected outputs of a regular run on the inputs above, as of 2017-05-10.
EXPECTED_NEW_PROFILES = ["daily#(0,2,1.000)#20170503", "once##20170510"]
EXPECTED_UPDATED_HISTORY = [
    "daily#(0,3,0.750)\t(9,1,0.250)#20170503",
    HISTORY[1],
    "once##20170510",
]
EXPECTED_SCORES = ["daily#20170503#6#0.75#2", "gone#20170101#128#1.0#0"]


def set_up_inputs(base_dir):
    """Write the inputs under ``in`` and return settings that put the outputs under ``out``."""
    for dt, lines in CARGO_LOG.items():
        write_lines(base_dir / f"in/log/dt={dt}", lines)
    output_names = ("new_profiles", "updated_history", "scores", "quarantine")
    return Settings.from_mapping(
        {
            "as_of": "2017-05-10",
            "log_path": str(base_dir / "in/log"),
            "users_path": write_lines(base_dir / "in/users", USER_LINES),
            "history_paths": write_lines(base_dir / "in/history", HISTORY),
            **{f"{name}_path": str(base_dir / "out" / name) for name in output_names},
        }
    )
