-- Every stored line with its batch.
SELECT batch, value FROM traj_lines
