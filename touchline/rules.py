"""League and team key columns, and configurable competition rules."""

from dataclasses import dataclass

LEAGUE_KEY = ["competition", "season"]
TEAM_KEY = [*LEAGUE_KEY, "team"]
MATCH_ORDER = ["kickoff", "match_id"]


@dataclass(frozen=True)
class Rules:
    """Rules for computing standings from match results. The defaults describe a 20-team double round-robin."""

    win_points: int = 3
    draw_points: int = 1
    loss_points: int = 0
    season_games: int = 38
    meetings: int = 2
    form_games: int = 5
    season_start_month: int = 8
    finished_statuses: tuple[str, ...] = ("FINISHED",)
    scheduled_statuses: tuple[str, ...] = ("SCHEDULED",)
    live_statuses: tuple[str, ...] = ("IN_PLAY", "PAUSED")
    called_off_statuses: tuple[str, ...] = ("CANCELLED", "AWARDED")

    def __post_init__(self) -> None:
        if not self.win_points > self.draw_points >= self.loss_points:
            raise ValueError(
                "a win must earn more than a draw, and a draw no less than a loss"
            )
        if min(self.season_games, self.meetings, self.form_games) < 1:
            raise ValueError("season_games, meetings and form_games must be positive")
        if not 1 <= self.season_start_month <= 12:
            raise ValueError("season_start_month must lie between 1 and 12")


STANDARD_RULES = Rules()
