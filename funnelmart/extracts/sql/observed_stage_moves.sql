-- Every move between stages that occurs.
-- uses: stage_transitions
SELECT DISTINCT fromstage, tostage FROM stage_transitions
